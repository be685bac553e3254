"""Structured Streaming over arriving swap files, file listings and the JSON-lines feed.

Each stream is a stateless (or key-deduplicating) transformation appended to a
Parquet file sink with its own checkpoint. The sink's commit log makes every
input file count exactly once across restarts: a stopped job started again with
the same checkpoint neither re-reads committed files nor skips new ones.

Exact distinct counts cannot be kept as streaming state, so the rollups are
computed in batch from the sink: only the chain-days that received data in a
run are recomputed, from all of their rows, which also folds in late files
without a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from routestats.operators import filters, rollups, routes
from routestats.operators.filters import keep_flagged
from routestats.operators.sizing import broadcast_if_bounded
from routestats.plans.warehouse import chain_day_keys, clustered
from routestats.sources.lines import RECORD_COLUMNS, parse_lines


# The fields of a swap record that streams use.
SWAP_FIELDS = ("orderId", "inputToken", "outputToken", "request", "BlockTime", "chain", "date", "hour")


def stream_folder(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``folder`` (optionally only names matching ``glob``)."""
    # Files are read whatever their age: a copy that keeps an old modification time is new to the stream.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                        name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet sink until all available input is processed, then stop."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or path} failed: {error}")
    return query


def swap_legs(records: DataFrame, excluded_tokens, chains) -> DataFrame:
    """Legs of streamed swap records, stamped with the time their micro-batch ran."""
    kept = filters.keep_swaps(records, excluded_tokens, chains)
    return routes.route_legs(kept).withColumn("ingested_at", F.current_timestamp())


# Spread of the first de-duplication step: copies of one line are split over this many tasks.
DEDUP_SPREAD = 32


def deduplicated_lines(lines: DataFrame, spread: int = DEDUP_SPREAD) -> DataFrame:
    """Drop redelivered lines, whenever they arrive.

    State is keyed by a SHA-256 digest of the line text (32 bytes per line,
    not the text). De-duplication runs in two steps so that a line delivered
    a huge number of times does not pile up in one task: first per (digest,
    delivery bucket), where a delivery's bucket comes from its ``line_id`` and
    copies are spread over ``spread`` tasks; then per digest, which sees at
    most ``spread`` copies of any line. Both steps are exact and replay the
    same way after a restart.
    """
    keyed = lines.withColumn("line_key", F.sha2(F.col("line"), 256)).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col("line_id")), F.lit(spread))
    )
    first = keyed.dropDuplicates(["line_key", "_bucket"])
    return first.dropDuplicates(["line_key"]).drop("line_key", "_bucket")


def accepted_line_records(lines: DataFrame) -> DataFrame:
    """Accepted lines as records, those of one chain and hour together.

    De-duplication leaves records spread by their digests. A sink with folders by
    hour would otherwise get a file for nearly every record.
    """
    records = keep_flagged(parse_lines(lines).select(*RECORD_COLUMNS, "accepted"), "accepted")
    return records.repartition("chain", "date", "hour")


def rejected_line_records(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines).withColumn("rejected", ~F.col("accepted"))
    return keep_flagged(parsed.select("line_id", "received_at", "line", "reason", "rejected"), "rejected")


def late_line_flags(lines: DataFrame, grace_hours: int = 25) -> DataFrame:
    """Each accepted delivery with whether it arrived more than ``grace_hours`` after its hour began."""
    parsed = parse_lines(lines)
    due = F.timestamp_seconds(F.unix_timestamp(F.col("date").cast("timestamp")) + (F.col("hour").cast("long") + grace_hours) * 3600)
    flags = parsed.select("chain", "date", (F.col("received_at") > due).alias("late"), "accepted")
    return keep_flagged(flags, "accepted")


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Committed output of a file sink (uncommitted files of a failed batch are ignored)."""
    return read_chain_folders(spark, path)


def read_chain_folders(spark: SparkSession, path: str) -> DataFrame:
    """A table in folders by chain, whose ids stay text even where they look like numbers."""
    found = spark.read.parquet(path).schema
    kinds = {"chain": StringType(), "chain_id": StringType(), "date": DateType()}
    return spark.read.schema(StructType([StructField(f.name, kinds.get(f.name, f.dataType)) for f in found])).parquet(path)


def refresh_from_legs_sink(spark: SparkSession, legs_path: str, table_path: str, grain: str) -> DataFrame:
    """Recompute the rollup of the chain-days that received legs since the last refresh; return the table.

    The newest batch time folded in is stored beside the table, after the table
    is written. A run that stopped between sink and refresh is thus completed by
    the next one.
    Only those chain-days are read back from the sink (a semi-join on the sink's
    partition columns) and replaced in the rollup table at ``table_path``
    (partitioned by chain and date); other days keep their files.
    """
    legs = read_sink(spark, legs_path)
    progress = f"{table_path}_refreshed"
    try:
        since = spark.read.parquet(progress).agg(F.max("ingested_at")).first()[0]
    except AnalysisException:  # nothing was refreshed yet
        since = None
    pending = legs if since is None else legs.where(F.col("ingested_at") > F.lit(since))
    newest = pending.agg(F.max("ingested_at").alias("ingested_at")).where("ingested_at is not null")
    newest = spark.createDataFrame(newest.collect(), newest.schema)
    touched = chain_day_keys(pending.select("chain_id", "date"))
    keys = broadcast_if_bounded(spark.createDataFrame(touched, "chain_id string, date date"))
    fresh = legs.join(keys, ["chain_id", "date"], "left_semi").drop("ingested_at")
    rollup = rollups.usage_hourly(fresh) if grain == "hourly" else rollups.usage_daily(fresh)
    clustered(rollup, ("chain_id", "date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "chain_id", "date"
    ).parquet(table_path)
    newest.write.mode("append").parquet(progress)
    return read_chain_folders(spark, table_path)
