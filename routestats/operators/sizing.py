"""Size-checked broadcasting and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routestats.config import MAX_BROADCAST_ROWS
from routestats.session import checkpoint_root


def broadcast_if_bounded(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it to at most ``limit`` rows.

    Larger inputs are returned unchanged and joined by shuffle (adaptive
    execution can still split skewed partitions).
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add the 1-based position of every row in a total ``order``, without a single-partition window.

    The sorted data is checkpointed so both passes see the same partitions; each
    row's ordinal is its partition's offset (a running sum over one count per
    partition) plus its index within the partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.withColumn(name, (F.col("_offset") + within + 1).cast("long")).drop("_pid", "_mid", "_offset")
