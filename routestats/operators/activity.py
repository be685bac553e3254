"""How DEXes are used across days, orders and token pairs.

These figures cannot be had from stored rollups: exact distinct orders do not
add up over days or DEXes. Each is one pass over the legs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routestats.functions.share import round_percentage
from routestats.functions.timefmt import parse_block_time, time_bucket
from routestats.operators import routes
from routestats.operators.rollups import with_share

WEEK = 7


def usage_by_block_day(legs: DataFrame) -> DataFrame:
    """Per chain, day and DEX: legs whose folder date is that day, and legs whose ``BlockTime`` lies in it.

    Legs without a readable block time count under a NULL day.
    """
    block_day = time_bucket(parse_block_time(F.col("BlockTime")), "day").cast("date")
    days = F.array(
        F.struct(F.col("date").alias("day"), F.lit(1).alias("folder"), F.lit(0).alias("block")),
        F.struct(block_day.alias("day"), F.lit(0).alias("folder"), F.lit(1).alias("block")),
    )
    return legs.select("chain_id", "dex_name", F.inline(days)).groupBy("chain_id", "day", "dex_name").agg(
        F.sum("folder").alias("folder_usage"), F.sum("block").alias("block_usage"))


def weekly_active_orders(legs: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """Legs, exact distinct orders and active days of the seven days up to each date of ``begin..end``, per chain and DEX.

    An order is active from a day it is seen until six days later. Its runs of
    active days are told by where they start and stop, so the orders of a date
    are a running sum of starts less stops, and no order is copied to every
    window that holds it. Dates without legs in their window give no row.
    """
    pair = ("chain_id", "dex_name")
    seen = legs.where(F.col("date").between(F.lit(begin - dt.timedelta(days=WEEK - 1)), F.lit(end))) \
        .groupBy(*pair, "orderId", "date").agg(F.count(F.lit(1)).alias("legs"))
    free_from = F.date_add(F.lag("date").over(Window.partitionBy(*pair, "orderId").orderBy("date")), WEEK)
    one = F.when(F.col("orderId").isNotNull(), 1).otherwise(0)
    events = F.array(
        F.struct("date", "legs", F.lit(0).alias("orders")),
        F.struct(F.greatest("date", "free_from").alias("date"), F.lit(0).cast("long").alias("legs"), one.alias("orders")),
        F.struct(F.date_add("date", WEEK).alias("date"), F.lit(0).cast("long").alias("legs"), (-one).alias("orders")),
    )
    daily = seen.withColumn("free_from", free_from).select(*pair, F.inline(events)).groupBy(*pair, "date").agg(
        F.sum("legs").alias("legs"), F.sum("orders").alias("orders"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("ahead")
    windows = daily.select("*", ahead).groupBy(*pair, F.date_add("date", F.col("ahead")).alias("date")).agg(
        F.sum("legs").alias("usage_count"),
        F.sum(F.when(F.col("ahead") == 0, F.col("orders")).otherwise(0)).alias("orders"),
        F.count_if(F.col("legs") > 0).cast("int").alias("active_days"),
    )
    active = F.sum("orders").over(Window.partitionBy(*pair).orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return windows.withColumn("unique_orders", active).where(
        (F.col("active_days") > 0) & F.col("date").between(F.lit(begin), F.lit(end))
    ).select("chain_id", "date", "dex_name", "usage_count", "unique_orders", "active_days")


def dex_order_overlap(legs: DataFrame) -> DataFrame:
    """Per chain and two DEXes that share orders: how many they share and how many each has.

    Orders are first counted by the set of DEXes they use, of which there are
    few, and only these sets are taken apart into pairs.
    """
    orders = legs.where(F.col("orderId").isNotNull()).groupBy("chain_id", "orderId").agg(
        F.array_sort(F.collect_set("dex_name")).alias("names"))
    sets = orders.groupBy("chain_id", "names").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("chain_id", "names", "n", F.posexplode("names").alias("at", "dex_a"))
    pairs = firsts.select("chain_id", "n", "dex_a", F.explode(F.expr("slice(names, at + 1, size(names))")).alias("dex_b"))
    counts = pairs.groupBy("chain_id", "dex_a", "dex_b").agg(F.sum("n").alias("shared_orders"))
    # A DEX paired with itself has all of its orders.
    own = F.when(F.col("dex_a") == F.col("dex_b"), F.col("shared_orders"))
    return counts.select(
        "*", F.max(own).over(Window.partitionBy("chain_id", "dex_a")).alias("orders_a"),
        F.max(own).over(Window.partitionBy("chain_id", "dex_b")).alias("orders_b"),
    ).where(F.col("dex_a") != F.col("dex_b"))


def dex_usage_by_pair(legs: DataFrame) -> DataFrame:
    """Per chain, input token, output token and DEX: legs, exact distinct orders and share of the pair's legs."""
    pair = ("chain_id", "inputToken", "outputToken")
    counts = legs.groupBy(*pair, "dex_name").agg(
        F.count(F.lit(1)).alias("usage_count"), F.countDistinct("orderId").alias("unique_orders"))
    return with_share(counts, pair)


def top_token_pairs(kept: DataFrame, top: int = 15) -> DataFrame:
    """The most routed token pairs of each chain by number of legs, ties by input and then output token.

    All pairs are counted, however many there are; a count is one row per pair
    after partial sums. Orders are only told apart for the pairs that are kept.
    """
    doc = F.col("doc")
    swaps = routes.parsed(kept, ("inputToken", "outputToken")).select(
        "chain_id", "inputToken", "outputToken", "orderId", routes.leg_count(doc).alias("legs"))
    pair = ["chain_id", "inputToken", "outputToken"]
    counts = swaps.groupBy(*pair).agg(F.sum("legs").alias("usage_count")).where("usage_count > 0")
    order = Window.partitionBy("chain_id").orderBy(F.desc("usage_count"), "inputToken", "outputToken")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    whole = counts.groupBy("chain_id").agg(F.sum("usage_count").alias("chain_total"))
    best = best.join(whole, "chain_id").withColumn("percentage", round_percentage("usage_count", "chain_total"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in pair]
    orders = (swaps.where("legs > 0").alias("s").join(best.alias("b"), same, "inner").groupBy("b.chain_id", "b.rank")
              .agg(F.count_distinct("s.orderId").alias("unique_orders")))
    return best.join(orders, ["chain_id", "rank"]).select("chain_id", "rank", "inputToken", "outputToken", "usage_count", "unique_orders", "percentage")
