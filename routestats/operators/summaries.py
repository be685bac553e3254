"""Figures over any span of days from small daily summaries, without reading swaps again.

A summary row holds, for a chain, date and DEX, the legs and two sketches that
can be merged: one of the orders (theta) and one of the leg weights (KLL).
Storing a day again replaces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 kept order hashes give estimates within 1.6 % in 95 of 100 cases.
ORDERS_LOG_SIZE = 14
#: Rank errors of quantiles stay below half a per cent.
WEIGHTS_SIZE = 1000
SUMMARY = "dex_name string, legs long, weights long, orders binary, weight_sketch binary, chain_id string, date date"


def daily_summaries(legs: DataFrame) -> DataFrame:
    """One row per chain, date and DEX from legs."""
    # Orders are hashed first: sketches of text would skip the empty order id.
    order = F.when(F.col("orderId").isNotNull(), F.xxhash64("orderId"))
    return legs.groupBy("chain_id", "date", "dex_name").agg(
        F.count("*").alias("legs"), F.count("weight").alias("weights"), F.theta_sketch_agg(order, ORDERS_LOG_SIZE).alias("orders"),
        F.kll_sketch_agg_bigint(F.col("weight").cast("long"), WEIGHTS_SIZE).alias("weight_sketch"))


def store_summaries(legs: DataFrame, folder: str) -> None:
    """Write the summaries of every chain-day that has legs, in place of those stored before."""
    (daily_summaries(legs).repartition("chain_id", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("chain_id", "date").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries, none if nothing was stored yet."""
    try:
        return spark.read.schema(SUMMARY).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY)


def cards_of_ranges(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per chain and range of dates within ``first..last``: legs, DEXes, and about how many orders there were over all DEXes.

    A day is part of every range that begins by then and ends no earlier, so the
    number of rows depends on the calendar alone.
    """
    day = F.lit(dt.timedelta(days=1))
    def in_ranges(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("date").between(F.lit(first), F.lit(last)))
                .withColumn("begin_date", F.explode(F.sequence(F.lit(first), F.col("date"), day)))
                .withColumn("end_date", F.explode(F.sequence(F.col("date"), F.lit(last), day))))

    keys = ["chain_id", "begin_date", "end_date"]
    dexes = in_ranges(summaries.select("chain_id", "date", "dex_name")).groupBy(*keys).agg(F.count_distinct("dex_name").alias("dex_count"))
    days = summaries.groupBy("chain_id", "date").agg(F.sum("legs").alias("legs"), F.theta_union_agg("orders", ORDERS_LOG_SIZE).alias("orders"))
    totals = in_ranges(days).groupBy(*keys).agg(F.sum("legs").alias("total_usage"),
                                                F.theta_sketch_estimate(F.theta_union_agg("orders", ORDERS_LOG_SIZE)).alias("approx_orders"))
    return totals.join(dexes, keys).select(*keys, "total_usage", "dex_count", "approx_orders")


def weight_quantiles(summaries: DataFrame) -> DataFrame:
    """Per chain and DEX the 10th, 50th and 90th percentile of the leg weights, for each date and, with a NULL date, for all dates."""
    known = summaries.where("weights > 0")
    whole = known.groupBy("chain_id", "dex_name").agg(F.lit(None).cast("date").alias("date"), F.sum("weights").alias("weights"),
                                                      F.kll_merge_agg_bigint("weight_sketch", WEIGHTS_SIZE).alias("weight_sketch"))
    columns = ["chain_id", "dex_name", "date", "weights"]
    rows = known.select(*columns, "weight_sketch").unionByName(whole)
    return rows.select(*columns, *[F.kll_sketch_get_quantile_bigint("weight_sketch", F.lit(q)).cast("int").alias(name)
                                   for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90"))])
