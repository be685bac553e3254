"""Hourly and daily rollups and the record counts of a load, all from one pass over the payloads.

Every record is parsed once and gives one row per leg, or a single row without a
leg. The first row of a record also carries the record itself, so counting
records needs no second pass. Rows are first summed per order, which makes
orders distinct and shrinks the data before it is grouped by hour and by day in
one step with grouping sets. Neither payloads nor legs are cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.functions import json_route as J
from routestats.operators.checks import classify
from routestats.operators.filters import TokenList
from routestats.operators.rollups import with_share
from routestats.operators.routes import leg_array

RECORD_COUNTS = ("rows", "null_request", "excluded", "malformed", "no_legs")


def day_grains(swaps: DataFrame, tokens: TokenList) -> DataFrame:
    """Per chain and date, usage by DEX for each hour (``is_daily`` false) and for the day (true), with record counts.

    Rows without ``dex_name`` hold only the counts of records without legs.
    """
    classed = classify(swaps, tokens)
    has_request = F.col("request").isNotNull()
    doc = F.when(has_request & F.col("_kept"), J.parse_document("request"))
    parsed = classed.select("chain", "date", "hour", "orderId", "request", "_excluded", "_kept", doc.alias("doc"))
    records = parsed.select(
        F.col("chain").alias("chain_id"), "date", "hour", "orderId", (~has_request).alias("null_request"),
        (has_request & F.col("_excluded")).alias("excluded"), (has_request & F.col("_kept") & F.col("doc").isNull()).alias("malformed"),
        F.posexplode_outer(leg_array(F.col("doc"), "request")).alias("at", "leg"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    no_legs = F.col("leg").isNull() & ~(F.col("null_request") | F.col("excluded") | F.col("malformed"))
    orders = records.groupBy("chain_id", "date", "hour", F.col("leg.dex_name").alias("dex_name"),
                             F.when(F.col("leg").isNotNull(), F.col("orderId")).alias("order")).agg(
        F.count("leg").alias("legs"), F.sum("leg.weight").alias("weight"), F.count_if(first).alias("rows"),
        *[F.count_if(first & F.col(c)).alias(c) for c in ("null_request", "excluded", "malformed")], F.count_if(first & no_legs).alias("no_legs"))
    keys = [F.col(c) for c in ("chain_id", "date", "dex_name", "hour")]
    return orders.groupingSets([keys, keys[:3]], *keys).agg(
        (F.grouping("hour") == 1).alias("is_daily"), F.sum("legs").alias("usage_count"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"), F.count_distinct("order").alias("unique_orders"),
        *[F.sum(c).alias(c) for c in RECORD_COUNTS])


def hourly_of(grains: DataFrame) -> DataFrame:
    """The hourly rollup, as ``rollups.usage_hourly`` gives it."""
    return grains.where("not is_daily and dex_name is not null").select(
        "chain_id", "date", "hour", "dex_name", "usage_count", "total_weight", "unique_orders")


def daily_of(grains: DataFrame) -> DataFrame:
    """The daily rollup with shares, as ``rollups.usage_daily`` gives it."""
    rows = grains.where("is_daily and dex_name is not null").select(
        "chain_id", "date", "dex_name", "usage_count", "total_weight", "unique_orders")
    return with_share(rows, ("chain_id", "date"))


def record_counts(grains: DataFrame) -> DataFrame:
    """Per chain and date with records: record and leg counts, and ``records_processed``, the hourly and daily rows of the day."""
    daily = F.col("is_daily")
    return grains.groupBy("chain_id", "date").agg(
        *[F.sum(F.when(daily, F.col(c))).alias(c) for c in RECORD_COUNTS], F.sum(F.when(daily, F.col("usage_count"))).alias("legs"),
        F.count("dex_name").alias("records_processed"))
