"""Run-log operators: numbering new runs, finding failed chain-days, run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routestats.schemas import RUN_LOG, conform


def next_run_rows(stored_log: DataFrame, new_runs: DataFrame, order: list[str]) -> DataFrame:
    """Number ``new_runs`` after the largest stored ``run_id`` in ``order``.

    ``new_runs`` is small (one row per chain and day of a load); the window that
    numbers it sees only those rows.
    """
    base = stored_log.agg(F.max("run_id")).first()[0] or 0
    rank = F.row_number().over(Window.orderBy(*order))
    return new_runs.withColumn("run_id", (F.lit(int(base)) + rank).cast("long"))


def as_log_rows(runs: DataFrame) -> DataFrame:
    """Conform run rows to the stored log schema (missing columns become NULL)."""
    cols = []
    for f in RUN_LOG.fields:
        cols.append(F.col(f.name) if f.name in runs.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return conform(runs.select(cols), RUN_LOG)


def failed_runs(log: DataFrame) -> DataFrame:
    """Chain-days whose latest run (largest ``run_id``) did not succeed."""
    latest = log.groupBy("chain_id", "run_date").agg(
        F.max_by(F.struct("run_id", "status", "error_message"), F.col("run_id")).alias("last")
    )
    return latest.where(F.col("last.status") != F.lit("success")).select(
        "chain_id", "run_date", F.col("last.run_id").alias("last_run_id"), F.col("last.status").alias("status"),
        F.col("last.error_message").alias("error_message"),
    )


def run_history_summary(log: DataFrame) -> DataFrame:
    """Per chain and status: runs, finished runs, their summed duration and latest run date."""
    finished = F.col("end_time").isNotNull()
    seconds = F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))
    return log.groupBy("chain_id", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(finished).alias("finished"),
        F.coalesce(F.sum(F.when(finished, seconds / F.lit(1e6))), F.lit(0.0)).cast("double").alias("total_seconds"),
        F.max("run_date").alias("last_run_date"),
    )


def last_run(log: DataFrame) -> DataFrame:
    """The row with the largest ``run_id``."""
    cols = ["run_id", "chain_id", "run_date", "start_time", "end_time", "status", "records_processed", "error_message"]
    return log.orderBy(F.desc("run_id")).limit(1).select(*cols)


def run_rows(chain: Column, run_date: Column, status: Column, records: Column, start: Column, end: Column,
             error: Column | None = None) -> list[Column]:
    return [
        chain.alias("chain_id"), run_date.cast("date").alias("run_date"), start.cast("timestamp").alias("start_time"),
        end.cast("timestamp").alias("end_time"), status.alias("status"), records.cast("long").alias("records_processed"),
        (error if error is not None else F.lit(None).cast("string")).alias("error_message"),
        end.cast("timestamp").alias("created_at"),
    ]
