"""What a longer exclusion list changes: only the chain-days that counted the new tokens are loaded again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.operators import filters, routes
from routestats.operators.checks import classify
from routestats.plans.incremental import refresh_days
from routestats.plans.load import LoadInputs, records_of
from routestats.plans.warehouse import Warehouse, chain_day_keys
from routestats.session import new_work_dir


def new_tokens(listed: DataFrame, since: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """The tokens listed only since a date, and all others. A token without a date is an old one."""
    is_new = F.coalesce(F.col("added_on") >= F.lit(since).cast("date"), F.lit(False))
    tokens = listed.where("token is not null").groupBy("token").agg(F.every(is_new).alias("is_new"))
    return tokens.where("is_new").select("token"), tokens.where("not is_new").select("token")


def losses(spark: SparkSession, inputs: LoadInputs, new: DataFrame, old: DataFrame) -> DataFrame:
    """Per chain, date and DEX that loses legs to the ``new`` tokens: legs and distinct orders before and after."""
    named = inputs.swaps.where("inputToken is not null and outputToken is not null")
    before = filters.keep_swaps(named, old, list(inputs.chains))
    # Payloads are parsed only on days that have a record with a new token.
    days = classify(before.select("chain", "date", "inputToken", "outputToken"), new).where("_excluded")
    keys = chain_day_keys(days.select(F.col("chain").alias("chain_id"), "date"))
    legs = routes.route_legs(classify(records_of(spark, before, keys), new), ("_excluded",))
    stays = ~F.col("_excluded")
    return legs.groupBy("chain_id", "date", "dex_name").agg(
        F.count(F.lit(1)).alias("usage_before"), F.count_if(stays).alias("usage_after"),
        F.count_distinct("orderId").alias("orders_before"), F.count_distinct(F.when(stays, F.col("orderId"))).alias("orders_after"),
    ).where("usage_after < usage_before")


def apply_exclusion_change(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, listed: DataFrame, since: str | dt.date,
                           clock: dt.datetime | None = None) -> DataFrame:
    """Load the chain-days again that counted a token listed since ``since``; return what each DEX lost there.

    ``listed`` is the whole exclusion list with ``token`` and ``added_on``. Other
    chain-days keep their rows, and the all-time totals are rebuilt.
    """
    new, old = new_tokens(listed, since)
    folder = new_work_dir(spark, "exclusion-change")
    losses(spark, inputs, new, old).write.parquet(folder)
    found = spark.read.parquet(folder)
    if found.head(1):
        refresh_days(spark, wh, LoadInputs(inputs.swaps, listed, inputs.chains), found, clock)
    return found
