"""Streaming jobs over a data folder: each streams one table's files until caught up.

A stream watches one table of the folder, which is a Parquet file or a folder of
part files. Sinks and checkpoints go to the ``work`` folder; a job that is
started again with the same one goes on where it stopped. Without it, each run
begins anew in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routestats.operators import filters, rollups
from routestats.plans import ingest
from routestats.schemas import SWAP_FILE, SWAP_LINE, SWAP_STORED
from routestats.session import new_work_dir
from routestats.sources.lines import RECORD_COLUMNS
from routestats.sources.tables import SourceTables, table_path
from routestats.streaming import feeds


def _table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A table as a stream: of its part files, or of the one file it is among the others of its folder."""
    path = table_path(root, name)
    if spark.read.schema(schema).parquet(path).select(F.col("_metadata.file_path")).where(
            ~F.col("_metadata.file_path").endswith(f"/{name}.parquet")).head(1):
        return feeds.stream_folder(spark, path, schema)
    return feeds.stream_folder(spark, root, schema, f"{name}.parquet")


def stream_usage_hourly(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly rollup kept current from swap files read as a stream.

    Legs are appended to a sink; the hourly rollup is then recomputed for the
    chain-days that received legs in this run (all of those days' legs), which
    equals the rollup over everything consumed.
    """
    t = SourceTables(spark, root)
    work = work or new_work_dir(spark, "stream-usage-hourly")
    records = _table(spark, root, "swaps", SWAP_STORED).select(*feeds.SWAP_FIELDS)
    legs = feeds.swap_legs(records, t.excluded_tokens(), filters.enabled_chains(t.chain_config()))
    feeds.run_until_caught_up(legs, f"{work}/legs", f"{work}/_checkpoint", ["chain_id", "date"])
    table = feeds.refresh_from_legs_sink(spark, f"{work}/legs", f"{work}/hourly", "hourly")
    return table.select(*rollups.HOURLY_KEYS, *rollups.MEASURES)


def stream_swap_lines_dedup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Feed lines accepted as a stream, redeliveries dropped; rejected lines go to a quarantine sink."""
    work = work or new_work_dir(spark, "stream-lines")
    lines = _table(spark, root, "swap_lines", SWAP_LINE)
    feeds.run_until_caught_up(
        feeds.accepted_line_records(feeds.deduplicated_lines(lines)), f"{work}/records", f"{work}/_checkpoint_records",
        list(ingest.RECORD_PARTITIONS),
    )
    feeds.run_until_caught_up(feeds.rejected_line_records(lines), f"{work}/quarantine", f"{work}/_checkpoint_quarantine")
    return ingest.read_records(spark, f"{work}/records").select(*RECORD_COLUMNS)


def stream_touched_days(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Chain-days that received files, from the file listing read as a stream."""
    work = work or new_work_dir(spark, "stream-listing")
    listing = _table(spark, root, "swap_files", SWAP_FILE)
    feeds.run_until_caught_up(listing.select("chain", "date", "file_path", "modified_at"), f"{work}/files", f"{work}/_checkpoint")
    files = feeds.read_sink(spark, f"{work}/files")
    return files.groupBy("chain", "date").agg(
        F.count(F.lit(1)).alias("files"), F.max("modified_at").cast("timestamp").alias("last_modified")
    )


def stream_late_lines(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Accepted feed deliveries and late ones per chain and date, from the feed read as a stream."""
    work = work or new_work_dir(spark, "stream-late-lines")
    lines = _table(spark, root, "swap_lines", SWAP_LINE)
    feeds.run_until_caught_up(feeds.late_line_flags(lines), f"{work}/flags", f"{work}/_checkpoint")
    flags = feeds.read_sink(spark, f"{work}/flags")
    return flags.groupBy("chain", "date").agg(F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late"))


def stream_usage_daily_lines(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily DEX rollup over the de-duplicated feed, read as a stream."""
    t = SourceTables(spark, root)
    work = work or new_work_dir(spark, "stream-lines-daily")
    lines = _table(spark, root, "swap_lines", SWAP_LINE)
    records = feeds.accepted_line_records(feeds.deduplicated_lines(lines))
    legs = feeds.swap_legs(records, t.excluded_tokens(), filters.enabled_chains(t.chain_config()))
    feeds.run_until_caught_up(legs, f"{work}/legs", f"{work}/_checkpoint", ["chain_id", "date"])
    table = feeds.refresh_from_legs_sink(spark, f"{work}/legs", f"{work}/daily", "daily")
    return table.select(*rollups.DAILY_KEYS, *rollups.MEASURES, "percentage")
