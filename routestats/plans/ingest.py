"""Batch ingestion: the JSON-lines feed into partitioned records, and quarantines.

Accepted feed records are written partitioned by chain, date and hour, the
layout the swap readers expect, with redelivered lines written once. Rejected
lines and malformed swap payloads go to their own quarantine folders with a
reason, apart from the clean data, so they can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.operators import checks
from routestats.schemas import SWAP_RECORD, conform
from routestats.sources import lines as L

RECORD_PARTITIONS = ("chain", "date", "hour")


def ingest_lines(lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Add accepted lines as swap records, and rejected lines (with line id and reason) apart.

    Records keep a digest of their line. A line whose digest is stored already,
    from this or an earlier batch, is not written again, so a batch may be
    repeated. Rejected lines are told apart by their id. A chain-hour with very
    many records is written by several tasks.
    """
    spark = lines.sparkSession
    new = _unseen(lines.withColumn("line_digest", F.sha2("line", 256)), spark, records_path, "line_digest")
    records = L.accepted_records(new).withColumn("line_digest", F.sha2("line", 256)).drop("line")
    records.hint("rebalance", *RECORD_PARTITIONS).write.mode("append").partitionBy(*RECORD_PARTITIONS).parquet(records_path)
    _unseen(L.rejected_lines(lines), spark, quarantine_path, "line_id").write.mode("append").parquet(quarantine_path)


def _unseen(rows: DataFrame, spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows whose key the table at ``path`` does not hold; all rows while there is no such table."""
    try:
        return rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    except AnalysisException:
        return rows


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    return conform(spark.read.schema(SWAP_RECORD).parquet(records_path), SWAP_RECORD)


def quarantine_malformed(swaps: DataFrame, quarantine_path: str) -> None:
    """Write records whose payload is not one well-formed JSON document, with a reason, to their own folder."""
    checks.malformed_payloads(swaps).write.mode("overwrite").parquet(quarantine_path)
