"""Report data sets and exports.

The dashboard's numbers are computed here as DataFrames from the stored
rollups, for one chain and an optional date: summary cards, three stacked
series, the distribution and the top DEXes. ``write_report`` writes each as
JSON records (one folder per data set) so any front end can draw them.
Exports write CSV or JSON with Spark's writers; nothing is collected.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.operators import views
from routestats.operators.frames import union_all
from routestats.schemas import STORED_TABLES


def report_dataset(hourly: DataFrame, daily: DataFrame, total: DataFrame, chain: str,
                   date: str | dt.date | None = None, k: int = 15) -> dict[str, DataFrame]:
    """All result sets behind the dashboard for ``chain`` and a date (None means all dates)."""
    d = views.slice_rollup(daily, chain, date)
    h = views.slice_rollup(hourly, chain, date)
    t = views.slice_rollup(total, chain)
    cards = views.summary_by_day(d) if date is not None else views.summary_all_time(t)
    return {
        "summary": cards,
        "series_daily": views.series_daily(d),
        "series_daily_share": views.series_daily_share(d),
        "series_hourly": views.series_hourly(h),
        "distribution": views.usage_distribution(t),
        "top_dexes": views.top_dexes(t, k),
        "available_dates": views.available_dates(daily),
    }


def write_report(datasets: dict[str, DataFrame], path: str) -> None:
    """Write each data set as JSON records under ``path/<name>/``."""
    for name, df in datasets.items():
        _json_ready(df).write.mode("overwrite").option("ignoreNullFields", False).json(f"{path.rstrip('/')}/{name}")


def _csv_text(df: DataFrame) -> DataFrame:
    """Columns as text: ISO dates, decimals with their scale, timestamps with a fraction only when they have one."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(iso_timestamp(F.col(f.name), sep=" ").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(cols)


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV without an index column, no white space trimmed; NULL is empty.

    The rows are in the parts of ``path/rows`` and the one header line is in
    ``path/header``, so that header and parts in their order make one CSV file.
    """
    text = _csv_text(df)
    names = df.sparkSession.createDataFrame([(",".join(f'"{c}"' if '"' in c or "," in c else c for c in df.columns),)], "header string")
    names.coalesce(1).write.mode("overwrite").text(f"{path}/header")
    (
        text.write.mode("overwrite")
        .option("header", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .csv(f"{path}/rows")
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text columns, exactly as written."""
    names = next(csv.reader([spark.read.text(f"{path}/header").head()[0]]))
    df = (
        spark.read.schema(", ".join(f"`{c}` string" for c in names)).option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(f"{path}/rows")
    )
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def iso_timestamp(ts: Column, sep: str = "T") -> Column:
    """'YYYY-MM-DDTHH:MM:SS' (or with another separator), six fraction digits only when there is a fraction."""
    day_time = f"yyyy-MM-dd'{sep}'HH:mm:ss"
    whole = F.unix_micros(ts.cast("timestamp")) % 1_000_000 == 0
    return F.when(whole, F.date_format(ts, day_time)).otherwise(F.date_format(ts, day_time + ".SSSSSS"))


def _json_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            cols.append(iso_timestamp(F.col(f.name)).alias(f.name))
        elif kind == "date":
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def export_json(tables: dict[str, DataFrame], path: str) -> None:
    """One JSON document folder per table; NULL written as null, ISO dates and timestamps, decimals as numbers."""
    for name, df in tables.items():
        _json_ready(df).write.mode("overwrite").option("ignoreNullFields", False).json(f"{path.rstrip('/')}/{name}")


def read_json_records(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The exported records as ``(table_name, record)`` text rows."""
    parts = [
        spark.read.text(f"{path.rstrip('/')}/{name}").select(F.lit(name).alias("table_name"), F.col("value").alias("record"))
        for name in names
    ]
    return union_all(parts)


ROLLUP_TABLES = [n for n in STORED_TABLES if n != "etl_run_log"]
