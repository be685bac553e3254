"""Usage rollups over legs and over stored rollups.

Measures per group:

* ``usage_count``: number of legs (additive);
* ``total_weight``: sum of leg weights, 0 when none are known (additive);
* ``unique_orders``: exact number of distinct non-NULL order ids (not additive).

The distinct count is exact. Spark plans it as an aggregation keyed by group
and order id followed by one keyed by group, so a dominant DEX is spread over
many tasks in the first step and only per-order partial counts meet in the
second. Shares are computed on rollup-sized data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routestats.functions.share import round_percentage

HOURLY_KEYS = ("chain_id", "date", "hour", "dex_name")
DAILY_KEYS = ("chain_id", "date", "dex_name")
PERIOD_KEYS = ("chain_id", "dex_name")
MEASURES = ("usage_count", "total_weight", "unique_orders")


def measures(order_col: str = "orderId") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("usage_count"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"),
        F.countDistinct(order_col).cast("long").alias("unique_orders"),
    ]


def rollup(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The three measures per ``keys`` over legs."""
    return legs.groupBy(*keys).agg(*measures())


def with_share(df: DataFrame, group: Sequence[str], count_col: str = "usage_count", out: str = "percentage") -> DataFrame:
    """Add the group's exact two-decimal share of ``count_col``."""
    with_total = df.withColumn("_group_total", F.sum(count_col).over(Window.partitionBy(*group)))
    return with_total.withColumn(out, round_percentage(F.col(count_col), F.col("_group_total"))).drop("_group_total")


def usage_hourly(legs: DataFrame) -> DataFrame:
    return rollup(legs, HOURLY_KEYS)


def usage_daily(legs: DataFrame) -> DataFrame:
    """Per chain, date and DEX with the share of the chain-day's legs."""
    return with_share(rollup(legs, DAILY_KEYS), ("chain_id", "date"))


def usage_period(legs: DataFrame) -> DataFrame:
    """Per chain and DEX over every leg given, with the share of the chain's legs."""
    return with_share(rollup(legs, PERIOD_KEYS), ("chain_id",))


def share_daily(legs: DataFrame) -> DataFrame:
    counts = legs.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("usage_count"))
    counts = counts.withColumn("day_total", F.sum("usage_count").over(Window.partitionBy("chain_id", "date")))
    return counts.withColumn("percentage", round_percentage("usage_count", "day_total"))


def share_hourly(legs: DataFrame) -> DataFrame:
    """Each DEX's share of its chain-hour's legs."""
    counts = legs.groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("usage_count"))
    counts = counts.withColumn("hour_total", F.sum("usage_count").over(Window.partitionBy("chain_id", "date", "hour")))
    return counts.withColumn("percentage", round_percentage("usage_count", "hour_total"))


def chain_day_summary(legs: DataFrame) -> DataFrame:
    """Per chain and date from legs: legs, exact distinct orders over all DEXes, and DEXes used.

    Unlike summing per-DEX distinct counts, an order routed through several DEXes
    counts once.
    """
    return legs.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.countDistinct("orderId").alias("unique_orders"),
        F.countDistinct("dex_name").alias("dexes"),
    )


def share_period(legs: DataFrame) -> DataFrame:
    counts = legs.groupBy(*PERIOD_KEYS).agg(F.count(F.lit(1)).alias("usage_count"))
    counts = counts.withColumn("chain_total", F.sum("usage_count").over(Window.partitionBy("chain_id")))
    return counts.withColumn("percentage", round_percentage("usage_count", "chain_total"))


def cumulative_from_daily(daily: DataFrame) -> DataFrame:
    """All-time totals from a daily rollup: summed measures, first day seen, share.

    ``unique_orders`` is knowingly a sum of daily distinct counts. Rebuilding from
    the daily table makes re-runs repeatable, unlike adding deltas.
    """
    totals = daily.groupBy(*PERIOD_KEYS).agg(
        F.sum("usage_count").cast("long").alias("usage_count"),
        F.sum("total_weight").cast("long").alias("total_weight"),
        F.sum("unique_orders").cast("long").alias("unique_orders"),
        F.min("date").alias("first_seen"),
    )
    return with_share(totals, ("chain_id",))


def refresh_shares(totals: DataFrame) -> DataFrame:
    """Recompute every share against its chain's current total (replacing stored values)."""
    return with_share(totals.drop("percentage"), ("chain_id",))


def merge_totals(stored: DataFrame, delta: DataFrame, run_time: Column) -> DataFrame:
    """Additive upsert of ``delta`` (measures + ``delta_first``) into stored totals.

    Matched pairs add the measures and keep their stored ``first_seen``; new pairs
    take ``delta_first``; stored-only pairs are unchanged. Every share of a
    touched chain is then recomputed. ``last_updated`` is ``run_time`` for merged
    rows and kept for the others.
    """
    s = stored.select(
        *PERIOD_KEYS,
        *[F.col(m).alias(f"s_{m}") for m in MEASURES],
        F.col("first_seen").alias("s_first"),
        F.col("last_updated").alias("s_updated"),
        F.lit(True).alias("in_stored"),
    )
    d = delta.select(
        *PERIOD_KEYS, *[F.col(m).alias(f"d_{m}") for m in MEASURES], "delta_first", F.lit(True).alias("in_delta")
    )
    joined = s.join(d, list(PERIOD_KEYS), "full_outer")
    in_delta = F.coalesce(F.col("in_delta"), F.lit(False))
    in_stored = F.coalesce(F.col("in_stored"), F.lit(False))
    merged = joined.select(
        *PERIOD_KEYS,
        *[
            (F.coalesce(F.col(f"s_{m}"), F.lit(0)) + F.coalesce(F.col(f"d_{m}"), F.lit(0))).cast("long").alias(m)
            for m in MEASURES
        ],
        F.when(in_stored, F.col("s_first")).otherwise(F.col("delta_first")).alias("first_seen"),
        F.when(in_delta, run_time.cast("timestamp")).otherwise(F.col("s_updated")).alias("last_updated"),
    )
    return with_share(merged, ("chain_id",)).select(
        *PERIOD_KEYS, *MEASURES, "percentage", "first_seen", "last_updated"
    )


def period_delta(legs: DataFrame) -> DataFrame:
    """Period rollup with the earliest date of each pair, ready for ``merge_totals``."""
    return legs.groupBy(*PERIOD_KEYS).agg(*measures(), F.min("date").alias("delta_first"))


def approx_orders(legs: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Rollup with a HyperLogLog++ estimate of distinct orders instead of the exact count.

    Partial sketches merge map-side, so the estimate needs no shuffle by order id.
    """
    return legs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"),
        F.approx_count_distinct("orderId", rsd).cast("long").alias("approx_orders"),
    )


def unique_orders_overcount(legs: DataFrame) -> DataFrame:
    """Per chain and DEX: summed daily distinct orders against the exact count over the span.

    The sum of daily distinct counts equals the number of distinct (date, order)
    pairs, so both figures come from one de-duplicated set of pairs.
    """
    pairs = legs.select(*PERIOD_KEYS, "date", "orderId").distinct()
    out = pairs.groupBy(*PERIOD_KEYS).agg(
        F.count("orderId").cast("long").alias("summed_daily"),
        F.countDistinct("orderId").cast("long").alias("exact"),
    )
    return out.withColumn("overcount", F.col("summed_daily") - F.col("exact"))


def records_processed(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Per chain and date: hourly rows plus daily rows a load writes."""
    h = hourly.groupBy("chain_id", "date").agg(F.count(F.lit(1)).alias("hourly_rows"))
    d = daily.groupBy("chain_id", "date").agg(F.count(F.lit(1)).alias("daily_rows"))
    joined = h.join(d, ["chain_id", "date"], "full_outer")
    hr = F.coalesce(F.col("hourly_rows"), F.lit(0)).cast("long")
    dr = F.coalesce(F.col("daily_rows"), F.lit(0)).cast("long")
    return joined.select("chain_id", "date", hr.alias("hourly_rows"), dr.alias("daily_rows"), (hr + dr).alias("records_processed"))


def records_from_hourly(hourly: DataFrame) -> DataFrame:
    """Per chain and date: hourly rows, daily rows (distinct DEX names of the day) and their sum."""
    counts = hourly.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).alias("hourly_rows"), F.countDistinct("dex_name").alias("daily_rows")
    )
    return counts.withColumn("records_processed", F.col("hourly_rows") + F.col("daily_rows"))


def fold_daily_merges(daily: DataFrame) -> DataFrame:
    """All-time totals as merging each day into the totals, oldest first, would leave them.

    Folding additive merges in date order is a sum per pair with the first
    merged date as ``first_seen``; computed in one aggregation, not a loop over days.
    """
    return cumulative_from_daily(daily)


def block_hour_rollup(legs_with_time: DataFrame) -> DataFrame:
    """Hourly rollup keyed by block time (``block_hour``) instead of the folder hour."""
    return rollup(legs_with_time, ("chain_id", "block_hour", "dex_name"))
