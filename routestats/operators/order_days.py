"""The orders of each chain-day and DEX, stored once, and exact counts of distinct orders over any dates.

Distinct orders of several days are not the sum of the daily counts. They are
when each order counts only on the first day it has with a DEX, and that day
follows from one slim row per day, DEX and order. A day is added or replaced
without reading the swaps of any other day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routestats.operators.checks import fold_name
from routestats.operators.rollups import PERIOD_KEYS, with_share
from routestats.operators.sizing import broadcast_if_bounded

ORDER_DAYS = "chain_id string, date date, dex_name string, orderId string, legs long, weight long"


def store_order_days(legs: DataFrame, folder: str) -> None:
    """Write the orders of every chain-day of ``legs``, in place of those stored for the same chain-day."""
    orders = legs.groupBy("chain_id", "date", "dex_name", "orderId").agg(
        F.count(F.lit(1)).alias("legs"), F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("weight"))
    # Rebalancing gives a chain-day few files and splits one that is too large for a task.
    orders.hint("rebalance", "chain_id", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "chain_id", "date").parquet(folder)


def read_order_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ORDER_DAYS).parquet(folder)


def totals_history(orders: DataFrame) -> DataFrame:
    """All-time totals of each chain and DEX as they stood after every date on which the chain has a leg."""
    keys = [*PERIOD_KEYS, "date"]
    days = orders.groupBy(*keys).agg(F.sum("legs").alias("legs"), F.sum("weight").alias("weight"))
    # An order is new to a DEX on its first date there.
    new = (orders.where("orderId is not null").groupBy(*PERIOD_KEYS, "orderId").agg(F.min("date").alias("date"))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("new_orders")))
    seen = days.groupBy(*PERIOD_KEYS).agg(F.min("date").alias("first_seen"))
    grid = seen.join(days.select("chain_id", "date").distinct(), "chain_id").where("date >= first_seen")
    so_far = Window.partitionBy(*PERIOD_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(days, keys, "left").join(new, keys, "left").select(*keys, "first_seen", *[
        F.coalesce(F.sum(part).over(so_far), F.lit(0)).alias(total)
        for part, total in (("legs", "usage_count"), ("weight", "total_weight"), ("new_orders", "unique_orders"))])
    return with_share(totals, ("chain_id", "date")).select(
        "chain_id", "date", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage", "first_seen")


def common_names(orders: DataFrame) -> DataFrame:
    """(chain_id, dex_name, name): the most used spelling of each DEX for every spelling on its chain.

    Spellings differ only by case, surrounding white space or Unicode form. Ties go to the first in byte order.
    """
    names = orders.groupBy("chain_id", "dex_name").agg(F.sum("legs").alias("legs")).withColumn("folded", fold_name("dex_name"))
    most_used = Window.partitionBy("chain_id", "folded").orderBy(F.desc("legs"), "dex_name")
    return names.select("chain_id", "dex_name", F.first("dex_name").over(most_used).alias("name"))


def usage_by_common_name(orders: DataFrame) -> DataFrame:
    """The daily rollup with all spellings of a DEX as one; an order under two spellings counts once."""
    named = orders.join(broadcast_if_bounded(common_names(orders)), ["chain_id", "dex_name"])
    usage = named.groupBy("chain_id", "date", "name").agg(
        F.sum("legs").alias("usage_count"), F.sum("weight").alias("total_weight"), F.count_distinct("orderId").alias("unique_orders"),
        F.count_distinct("dex_name").alias("spellings"))
    return with_share(usage, ("chain_id", "date")).select(
        "chain_id", "date", F.col("name").alias("dex_name"), "usage_count", "total_weight", "unique_orders", "percentage", "spellings")
