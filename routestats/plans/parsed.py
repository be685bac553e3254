"""Swap records with their payload parsed once, stored for reloads and new analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.functions import json_route as J
from routestats.functions.timefmt import parse_block_time
from routestats.operators import filters
from routestats.operators.routes import LEG_ARRAY, leg_array

COLUMNS = ("chain", "date", "hour", "orderId", "inputToken", "outputToken", "block_time", "legs")
PARSED_SWAP = (f"hour int, orderId string, inputToken string, outputToken string, block_time timestamp, legs {LEG_ARRAY}, "
               "chain string, date date")


def store_parsed(swaps: DataFrame, folder: str) -> None:
    """Write every record with its legs as a typed array, by chain and date; days stored before are replaced.

    ``legs`` is NULL for a record without a well-formed payload. No chain or
    token is left out, so a changed configuration needs no new parsing.
    """
    docs = swaps.withColumn("doc", J.parse_document("request"))
    rows = docs.select("hour", "orderId", "inputToken", "outputToken", parse_block_time(F.col("BlockTime")).alias("block_time"),
                       leg_array(F.col("doc"), "request").alias("legs"), "chain", "date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chain", "date").parquet(folder)


def read_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PARSED_SWAP).parquet(folder).select(*COLUMNS)


def legs_of_parsed(parsed: DataFrame, tokens: filters.TokenList, chains: DataFrame | list[str] | None) -> DataFrame:
    """The legs that ``routes.route_legs`` finds in the records, without reading a payload."""
    kept = filters.exclude_tokens(filters.keep_chains(parsed, chains), tokens)
    return kept.select(F.col("chain").alias("chain_id"), "date", "hour", "orderId", F.explode("legs").alias("leg")).select(
        "chain_id", "date", "hour", "orderId", "leg.dex_name", "leg.weight")
