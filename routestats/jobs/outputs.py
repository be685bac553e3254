"""Jobs that write results: merged totals, exports and the report data sets.

Each writes under a fresh folder of the session's checkpoint directory (never
over a table it reads) and returns what it reads back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.jobs.stored import EmptyRollups
from routestats.jobs.swaps import legs_of
from routestats.operators import rollups, views
from routestats.operators.filters import enabled_chains
from routestats.operators.frames import union_all
from routestats.plans import report
from routestats.schemas import TOTAL, conform
from routestats.session import new_work_dir
from routestats.sources.tables import SourceTables


def merge_totals(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Stored all-time totals plus the swaps' period rollup, shares refreshed, written to a new location."""
    t = SourceTables(spark, root)
    delta = rollups.period_delta(legs_of(t))
    clock = F.lit(run_time).cast("timestamp") if run_time else F.current_timestamp()
    merged = rollups.merge_totals(t.total(), delta, clock)
    out = new_work_dir(spark, "merged-totals")
    conform(merged, TOTAL).write.mode("errorifexists").partitionBy("chain_id").parquet(out)
    return conform(spark.read.schema(TOTAL).parquet(out), TOTAL)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily rollup exported as CSV with a header, read back as text."""
    out = new_work_dir(spark, "export-csv")
    report.export_csv(SourceTables(spark, root).daily(), out)
    return report.read_csv_text(spark, out)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """The three stored rollups exported as JSON records, one folder per table, read back as text."""
    t = SourceTables(spark, root)
    out = new_work_dir(spark, "export-json")
    tables = {name: t.table(name) for name in report.ROLLUP_TABLES}
    report.export_json(tables, out)
    return report.read_json_records(spark, out, list(tables))


def report_dataset(spark: SparkSession, root: str, chain: str = "bsc", date: str | None = None) -> DataFrame:
    """Every data set of the dashboard for one chain, written as JSON and read back in long form."""
    t = SourceTables(spark, root)
    datasets = report.report_dataset(t.hourly(), t.daily(), t.total(), chain, date)
    out = new_work_dir(spark, "report")
    report.write_report(datasets, out)
    parts = [
        spark.read.text(f"{out}/{name}").select(F.lit(name).alias("dataset"), F.col("value").alias("record"))
        for name in datasets
    ]
    return union_all(parts)


def report_all_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the dashboard for all enabled chains and dates, written together and read back."""
    t = SourceTables(spark, root)
    if t.hourly().isEmpty() and t.daily().isEmpty():
        raise EmptyRollups("dex_usage_hourly and dex_usage_daily are both empty")
    chains = enabled_chains(t.chain_config())
    panels = views.report_panels(*[df.join(chains, "chain_id", "left_semi") for df in (t.hourly(), t.daily(), t.total())])
    out = new_work_dir(spark, "report-all-chains")
    panels.write.partitionBy("panel").parquet(out)
    return spark.read.schema(panels.schema).parquet(out).select(panels.columns)
