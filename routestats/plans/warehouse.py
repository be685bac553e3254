"""The stored tables and how loads change them.

Layout under one root folder (any Hadoop-compatible path shared by the cluster):

* ``dex_usage_hourly/`` and ``dex_usage_daily/``: Parquet partitioned by
  ``chain_id`` and ``date``, so a load rewrites only the chain-days it touches;
* ``dex_usage_total/``: Parquet partitioned by ``chain_id``, rebuilt from the
  daily table after each load (repeatable, unlike adding deltas);
* ``etl_run_log/``: append-only Parquet.

Chain-days are replaced with dynamic partition overwrite: partitions present in
the new rows are swapped, neighbours keep their files. A touched chain-day that
now has no rows is cleared by overwriting its partition with an empty result.
Writes are not atomic across tables, so they happen in the order hourly, daily,
totals, log, and a failed load is recovered by re-running it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routestats.operators import rollups
from routestats.operators.filters import keep_chains
from routestats.operators.frames import union_all
from routestats.schemas import RUN_LOG, STORED_TABLES, TOTAL, conform


# Data-quality counts recorded by each load, next to the stored tables.
CHECKS_TABLE = "_load_checks"
# Declared, as are all tables in folders, so that a chain named 056 is not read back as a number.
LOAD_CHECKS = ("chain string, date date, rows long, null_request long, excluded long, malformed long, no_legs long, legs long, "
               "checked_at timestamp")


class Warehouse:
    """Read and write the four stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str):
        return STORED_TABLES[name][0]

    def partitions(self, name: str) -> tuple[str, ...]:
        return STORED_TABLES[name][3]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(self.schema(name)).parquet(self.path(name)).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """The table with its declared column order and types."""
        df = self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        return conform(df, self.schema(name))

    def init_tables(self) -> DataFrame:
        """Create every absent table, empty and typed; existing tables are not touched.

        Returns one row per table with its row count afterwards.
        """
        for name, (schema, _keys, _req, parts) in STORED_TABLES.items():
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schema)
                writer = empty.write.mode("errorifexists")
                if parts:
                    writer = writer.partitionBy(*parts)
                writer.parquet(self.path(name))
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        parts = [
            self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in STORED_TABLES
        ]
        return union_all(parts)

    def import_table(self, name: str, rows: DataFrame) -> None:
        """Load rows exported elsewhere (any column order) as the whole content of ``name``."""
        parts = self.partitions(name)
        writer = clustered(conform(rows, self.schema(name)), parts).write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.option("partitionOverwriteMode", "static").parquet(self.path(name))

    def replace_chain_days(self, name: str, rows: DataFrame, touched: DataFrame | list,
                           present: list | None = None) -> None:
        """Make ``rows`` the whole content of every (chain_id, date) in ``touched``.

        Other chain-days keep their files. Touched chain-days without rows are
        cleared. ``touched`` (a DataFrame or a list of keys) and ``present`` (the
        keys ``rows`` covers, computed when not given) hold one key per
        chain-day of the load, so they are small.
        """
        schema = self.schema(name)
        clustered(conform(rows, schema), ("chain_id", "date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("chain_id", "date").parquet(self.path(name))
        if present is None:
            present = chain_day_keys(rows)
        self.clear_chain_days(name, set(chain_day_keys(touched)) - set(present))

    def clear_chain_days(self, name: str, keys: Iterable[tuple[str, dt.date]]) -> None:
        """Leave no rows in the given chain-days."""
        data_schema = StructType([f for f in self.schema(name).fields if f.name not in ("chain_id", "date")])
        empty = self.spark.createDataFrame([], data_schema)
        for chain_id, date in sorted(keys):
            folder = f"{self.path(name)}/chain_id={partition_text(chain_id)}/date={date.isoformat()}"
            empty.write.mode("overwrite").parquet(folder)

    def rebuild_totals(self, run_time: Column, chains: Iterable[str] | None = None) -> None:
        """Rebuild all-time totals from the daily table, of all chains or of the given ones alone."""
        daily = keep_chains(self.read("dex_usage_daily"), chains, column="chain_id")
        totals = rollups.cumulative_from_daily(daily).withColumn("last_updated", run_time.cast("timestamp"))
        clustered(conform(totals, TOTAL), ("chain_id",)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static" if chains is None else "dynamic"
        ).partitionBy("chain_id").parquet(self.path("dex_usage_total"))
        if chains is not None:
            left = {row.chain_id for row in daily.select("chain_id").distinct().collect()}
            empty = self.spark.createDataFrame([], StructType([f for f in TOTAL.fields if f.name != "chain_id"]))
            for chain_id in sorted(set(chains) - left):
                empty.write.mode("overwrite").parquet(f"{self.path('dex_usage_total')}/chain_id={partition_text(chain_id)}")

    def append_log(self, rows: DataFrame) -> None:
        conform(rows, RUN_LOG).write.mode("append").parquet(self.path("etl_run_log"))

    def append_checks(self, counts: DataFrame, clock: dt.datetime | None = None) -> None:
        """Keep a load's data-quality counts next to the tables: one row per chain and date, that of the latest load."""
        clustered(stamp(counts, "checked_at", clock), ("chain", "date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("chain", "date").parquet(self.path(CHECKS_TABLE))

    def read_checks(self) -> DataFrame:
        return self.spark.read.schema(LOAD_CHECKS).parquet(self.path(CHECKS_TABLE))


# Characters that partition folder names write as %XX (besides control characters), as Hive-style writers do.
PARTITION_ESCAPED = set('"#%\'*/:=?\\{[]^')


def partition_text(value: str) -> str:
    """A partition value as it appears in a folder name."""
    return "".join(
        f"%{ord(c):02X}" if c in PARTITION_ESCAPED or ord(c) < 0x20 or ord(c) == 0x7F else c for c in str(value)
    )


def chain_day_keys(keys: DataFrame | list) -> list[tuple]:
    """(chain_id, date) pairs of a load, from a DataFrame (collected: one row per chain-day) or a list."""
    if isinstance(keys, DataFrame):
        return [(r.chain_id, r.date) for r in keys.select("chain_id", "date").distinct().collect()]
    return [tuple(k) for k in keys]


def clustered(df: DataFrame, partition_cols) -> DataFrame:
    """Route each output partition's rows to one task, so a partition gets one file, not one per task."""
    return df.repartition(*partition_cols) if partition_cols else df


def stamp(df: DataFrame, column: str, clock: dt.datetime | None) -> DataFrame:
    """Set an audit column to the injected clock, or to the current time."""
    value = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(column, value)
