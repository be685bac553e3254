"""Incremental refresh: recompute the chain-days that received files since the last run.

The file listing says which data files there are. A ledger next to the stored
tables keeps the path of every file that a load has read, so a file is new if
its path is, whatever its time stamp says: a file copied in late with an old
time, or listed later with the time of an earlier one, is loaded once. The
chain-days of new files are rolled up again from all their records and replace
the stored days, which absorbs late files without any watermark. Paths join the
ledger after the tables are written, so a run that stops midway is completed by
the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.operators import filters
from routestats.plans.load import LoadInputs, compute_days, load_chain_days, publish_days
from routestats.plans.warehouse import Warehouse, chain_day_keys
from routestats.schemas import SWAP_RECORD
from routestats.session import new_work_dir
from routestats.streaming import feeds

# Small tables next to the stored ones: the files read, the listing checkpoint, and the arrivals stream's sink and progress.
LEDGER_TABLE = "_files_read"
STATE_TABLE = "_refresh_checkpoint"
ARRIVALS_TABLE = "_arrivals"
ARRIVALS_STATE = "_arrivals_refreshed"


def files_read(wh: Warehouse) -> DataFrame | None:
    """The paths of all files that loads have read, or None before the first."""
    try:
        return wh.spark.read.schema("file_path string").parquet(wh.path(LEDGER_TABLE))
    except AnalysisException:
        return None


def unread_files(wh: Warehouse, swap_files: DataFrame) -> DataFrame:
    """Listed files whose path is not in the ledger."""
    known = files_read(wh)
    return swap_files if known is None else swap_files.join(known, "file_path", "left_anti")


def _remember(files: DataFrame, wh: Warehouse) -> None:
    files.select("file_path").distinct().write.mode("append").parquet(wh.path(LEDGER_TABLE))


def data_files(swap_files: DataFrame) -> DataFrame:
    """Parquet files of the listing, without markers and hidden files."""
    name = F.element_at(F.split("file_path", "/"), -1)
    return swap_files.where(name.endswith(".parquet") & ~F.substring(name, 1, 1).isin(".", "_"))


def load_unread_files(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, swap_files: DataFrame,
                      clock: dt.datetime | None = None) -> DataFrame:
    """Load every chain-day that holds an unread data file, whole; return one row for each.

    A row has ``chain_id``, ``date``, ``new_files``, the data files read for the
    first time, and ``records_processed``, the hourly and daily rows of the day.
    A chain-day whose load failed keeps its files unread.
    """
    folder = new_work_dir(spark, "unread-files")
    listed = filters.keep_chains(data_files(swap_files), list(inputs.chains))
    unread_files(wh, listed).select(F.col("chain").alias("chain_id"), "date", "file_path").write.parquet(folder)
    files = spark.read.parquet(folder)
    log = load_chain_days(spark, wh, inputs, files.select("chain_id", "date"), clock)
    done = log.where("status = 'success'").select("chain_id", F.col("run_date").alias("date"), "records_processed")
    loaded = files.join(done, ["chain_id", "date"])
    _remember(loaded, wh)
    return loaded.groupBy("chain_id", "date").agg(F.count_distinct("file_path").alias("new_files"), F.first("records_processed").alias("records_processed"))


def refresh_days(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, keys: DataFrame,
                 clock: dt.datetime | None = None) -> DataFrame:
    """Recompute the given (chain_id, date) days from all their records, replace them, rebuild totals.

    Returns the new daily rows of those days (none for a day that no longer has legs).
    """
    touched = chain_day_keys(filters.keep_chains(keys.select("chain_id", "date"), list(inputs.chains), column="chain_id"))
    done = publish_days(wh, compute_days(spark, inputs, touched), clock)
    for table in ("dex_usage_hourly", "dex_usage_daily"):
        wh.clear_chain_days(table, set(touched) - set(done))
    wh.rebuild_totals(F.lit(clock).cast("timestamp") if clock else F.current_timestamp())
    listed = spark.createDataFrame(touched, "chain_id string, date date")
    return wh.read("dex_usage_daily").join(listed, ["chain_id", "date"], "left_semi").drop("created_at")


def refresh_from_arrivals(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, swaps_root: str,
                          clock: dt.datetime | None = None) -> DataFrame:
    """Refresh the days of swap files that arrived since the last run, found by a file stream.

    The stream over the swap root (``chain=/date=/hour=`` folders) remembers in
    its checkpoint which files it has seen; each run appends the (chain, date)
    of new files to a small sink and then recomputes exactly those days. A run
    interrupted after the stream committed is completed by the next run, since
    the sink keeps every touched day until it is refreshed.
    """
    arrivals = wh.path(ARRIVALS_TABLE)
    stream = feeds.stream_folder(spark, swaps_root, SWAP_RECORD)
    touched = stream.select(F.col("chain").alias("chain_id"), "date", F.current_timestamp().alias("seen_at"))
    before = read_checkpoint(spark, wh, ARRIVALS_STATE)
    feeds.run_until_caught_up(touched, f"{arrivals}/days", f"{arrivals}/_checkpoint")
    days = spark.read.parquet(f"{arrivals}/days")
    pending = days if before is None else days.where(F.col("seen_at") > F.lit(before))
    newest = pending.agg(F.max("seen_at")).first()[0]
    out = refresh_days(spark, wh, inputs, pending.select("chain_id", "date"), clock)
    if newest is not None:
        write_checkpoint(spark, wh, newest, ARRIVALS_STATE)
    return out


def read_checkpoint(spark: SparkSession, wh: Warehouse, table: str = STATE_TABLE) -> dt.datetime | None:
    try:
        row = spark.read.parquet(wh.path(table)).agg(F.max("checkpoint")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def write_checkpoint(spark: SparkSession, wh: Warehouse, value: dt.datetime, table: str = STATE_TABLE) -> None:
    spark.createDataFrame([(value,)], "checkpoint timestamp").write.mode("append").parquet(wh.path(table))


def incremental_refresh(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, swap_files: DataFrame,
                        checkpoint: dt.datetime | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Refresh the days of new files in the stored tables; return the new daily rows of those days.

    New are the files that no earlier refresh has seen. ``checkpoint`` is for a
    first run over tables that were loaded before: files that landed up to then
    count as seen. The newest ``modified_at`` of the listing is recorded as the
    next checkpoint, for reports; the ledger of files decides.
    """
    folder = new_work_dir(spark, "refresh")
    listed = swap_files if checkpoint is None else swap_files.where(F.col("modified_at") > F.lit(checkpoint))
    unread_files(wh, listed).select(F.col("chain").alias("chain_id"), "date", "file_path", "modified_at").write.parquet(folder)
    files = spark.read.parquet(folder)
    out = refresh_days(spark, wh, inputs, files, clock)
    older = swap_files.where(F.col("modified_at") <= F.lit(checkpoint)).select("file_path") if checkpoint is not None else files.select("file_path").limit(0)
    _remember(unread_files(wh, files.select("file_path").unionByName(older)), wh)
    newest = files.agg(F.max("modified_at")).first()[0]
    if newest is not None:
        write_checkpoint(spark, wh, newest)
    return out
