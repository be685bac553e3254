"""Data checks on swap records, file listings and stored tables.

Each check returns a DataFrame of findings so it can be written next to a
load, gate publishing, or be inspected. All of them are single aggregations or
filters; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from routestats.functions import json_route as J
from routestats.functions.timefmt import hour_start, parse_block_time, seconds_between
from routestats.operators.filters import TokenList, _token_values, keep_flagged
from routestats.operators.frames import union_all
from routestats.operators.routes import leg_count
from routestats.operators.sizing import broadcast_if_bounded
from routestats.schemas import STORED_TABLES


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Unicode NFKC, lower case, surrounding white space trimmed (applied to distinct names only)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).lower().strip())


class PublishBlocked(RuntimeError):
    """Raised when stored tables break their keys or required columns."""


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and check: rows whose key repeats, and rows with a required column NULL.

    Checks with no violation are listed with 0. One aggregation per table.
    """
    parts = []
    for name, df in tables.items():
        _, keys, required, _ = STORED_TABLES[name]
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
        ).select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "violations")
        parts.append(dup)
        cols = list(dict.fromkeys([*keys, *required]))
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        stacked = nulls.select(
            F.explode(F.array(*[F.struct(F.lit(f"null:{c}").alias("check"), F.col(c).alias("violations")) for c in cols])).alias("v")
        ).select(F.lit(name).alias("table_name"), "v.check", "v.violations")
        parts.append(stacked)
    return union_all(parts)


def assert_publishable(violations: DataFrame) -> None:
    """Raise ``PublishBlocked`` when any check counts a violation."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}/{r.check}={r.violations}" for r in bad)
        raise PublishBlocked(f"stored tables break constraints: {detail}")


def classify(swaps: DataFrame, tokens: TokenList) -> DataFrame:
    """Add ``_excluded``, a token is NULL or exactly equals a listed token, and ``_kept``, what ``exclude_tokens`` keeps.

    The two are opposites, but that an empty list keeps records with a NULL token.
    """
    values, table = _token_values(tokens)
    any_null = F.col("inputToken").isNull() | F.col("outputToken").isNull()
    if table is None:
        listed = (F.col("inputToken").isin(values) | F.col("outputToken").isin(values)) if values else F.lit(False)
        excluded = F.coalesce(any_null | listed, F.lit(True))
        return swaps.withColumn("_excluded", excluded).withColumn("_kept", ~excluded if values else F.lit(True))
    listed = broadcast_if_bounded(table.where(F.col("token").isNotNull()).distinct())
    flagged = swaps.join(
        listed.select(F.col("token").alias("inputToken"), F.lit(True).alias("_in_listed")), "inputToken", "left"
    ).join(listed.select(F.col("token").alias("outputToken"), F.lit(True).alias("_out_listed")), "outputToken", "left")
    hit = F.col("_in_listed").isNotNull() | F.col("_out_listed").isNotNull()
    return flagged.withColumn("_excluded", any_null | hit).withColumn("_kept", ~F.col("_excluded"))


def validate_swaps(swaps: DataFrame, tokens: TokenList) -> DataFrame:
    """Per chain and date: rows, and how many are NULL payloads, excluded, malformed, leg-less.

    Each row is put in the first class that fits. ``legs`` counts the legs the
    well-formed rows yield, computed per row without unnesting.
    """
    classed = classify(swaps, tokens).select(
        "chain", "date", "request", "_excluded", J.parse_document("request").alias("doc")
    )
    null_request = F.col("request").isNull()
    excluded = ~null_request & F.col("_excluded")
    malformed = ~null_request & ~F.col("_excluded") & F.col("doc").isNull()
    good = ~null_request & ~F.col("_excluded") & F.col("doc").isNotNull()
    legs = F.when(good, leg_count(F.col("doc"))).otherwise(F.lit(0))
    per_row = classed.select(
        "chain", "date", null_request.alias("n"), excluded.alias("x"), malformed.alias("m"), good.alias("g"), legs.alias("legs")
    )
    return per_row.groupBy("chain", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("n").alias("null_request"),
        F.count_if("x").alias("excluded"),
        F.count_if("m").alias("malformed"),
        F.count_if(F.col("g") & (F.col("legs") == 0)).alias("no_legs"),
        F.sum("legs").cast("long").alias("legs"),
    )


def validate_parsed(swaps: DataFrame, docs: DataFrame, tokens: TokenList) -> DataFrame:
    """The ``validate_swaps`` counts for ``swaps`` whose kept records are already parsed in ``docs``.

    ``docs`` holds the parsed payloads (see ``routes.parsed``) of exactly the
    records of ``swaps`` with a payload and allowed tokens, so the payloads are
    not parsed a second time: NULL and excluded records are counted from plain
    columns, the rest from the parsed documents.
    """
    plain = classify(swaps, tokens).groupBy("chain", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("request").isNull()).alias("null_request"),
        F.count_if(F.col("request").isNotNull() & F.col("_excluded")).alias("excluded"),
    )
    per_doc = docs.select(
        F.col("chain_id").alias("chain"), "date", F.col("doc").isNull().alias("bad"),
        F.when(F.col("doc").isNotNull(), leg_count(F.col("doc"))).alias("legs"),
    )
    parsed_counts = per_doc.groupBy("chain", "date").agg(
        F.count_if("bad").alias("malformed"),
        F.count_if(F.col("legs") == 0).alias("no_legs"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("long").alias("legs"),
    )
    joined = plain.join(parsed_counts, ["chain", "date"], "left")
    return joined.select(
        "chain", "date", "rows", "null_request", "excluded",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("malformed", "no_legs", "legs")],
    )


def malformed_payloads(swaps: DataFrame) -> DataFrame:
    """Records whose payload is present but not exactly one well-formed JSON document."""
    text = F.col("request")
    plain = F.try_parse_json(text)
    reason = (
        F.when(F.trim(text) == "", F.lit("empty payload"))
        .when(plain.isNull(), F.lit("not valid JSON (truncated, bad quoting or duplicate key)"))
        .otherwise(F.lit("text after the JSON document"))
    )
    flagged = swaps.withColumn("_bad", text.isNotNull() & ~J.is_well_formed(text)).withColumn("reason", reason)
    return keep_flagged(flagged, "_bad")


def duplicate_records(swaps: DataFrame) -> DataFrame:
    """Records occurring more than once with identical values (source file aside).

    Grouping treats NULL as equal to NULL; copies are counted map-side first, so a
    heavily repeated record does not pile up in one task.
    """
    cols = [c for c in swaps.columns if c != "source_file"]
    grouped = swaps.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files")
    )
    return grouped.where(F.col("copies") > 1).select("chain", "date", "hour", "orderId", "request", "copies", "files")


def late_block_rows(swaps: DataFrame) -> DataFrame:
    """Records whose block time lies outside the hour folder they were written to."""
    start = hour_start(F.col("date"), F.col("hour"))
    timed = swaps.select("chain", "date", "hour", "orderId", parse_block_time(F.col("BlockTime")).alias("block_time"), start.alias("_start"))
    outside = (F.col("block_time") < F.col("_start")) | (F.col("block_time") >= F.col("_start") + F.expr("INTERVAL 1 HOUR"))
    return timed.where(F.col("block_time").isNotNull() & outside).select(
        "chain", "date", "hour", "orderId", "block_time",
        seconds_between(F.col("_start"), F.col("block_time")).cast("long").alias("lag_seconds"),
    )


def unconfigured_chains(swaps: DataFrame, chain_config: DataFrame) -> DataFrame:
    """Chains with data but not enabled, and enabled chains with no data."""
    present = swaps.groupBy("chain").agg(F.count(F.lit(1)).alias("swaps"))
    enabled = chain_config.where(F.col("enabled")).select(F.col("chain_id").alias("chain")).distinct()
    not_enabled = present.join(enabled, "chain", "left_anti").select("chain", F.lit("not_enabled").alias("issue"), "swaps")
    no_data = enabled.join(present, "chain", "left_anti").select("chain", F.lit("no_data").alias("issue"), F.lit(0).cast("long").alias("swaps"))
    return not_enabled.unionByName(no_data)


def missing_days(daily: DataFrame) -> DataFrame:
    """Days between each chain's first and last stored date that have no daily rows."""
    spans = daily.groupBy("chain_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    every_day = spans.select("chain_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    present = daily.select("chain_id", "date").distinct()
    return every_day.join(present, ["chain_id", "date"], "left_anti")


def source_availability(swaps: DataFrame, chains: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """Per chain and day of ``begin..end``: whether records exist and in how many files."""
    days = chains.select(
        F.col("chain_id"), F.explode(F.sequence(F.lit(begin), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    files = (
        swaps.where(F.col("date").between(F.lit(begin), F.lit(end)))
        .groupBy(F.col("chain").alias("chain_id"), "date")
        .agg(F.countDistinct("source_file").alias("file_count"))
    )
    joined = days.join(files, ["chain_id", "date"], "left")
    count = F.coalesce(F.col("file_count"), F.lit(0)).cast("long")
    return joined.select("chain_id", "date", (count > 0).alias("has_data"), count.alias("file_count"))


def dex_name_variants(legs: DataFrame) -> DataFrame:
    """Names that differ only by case, surrounding white space or Unicode form, within a chain."""
    names = legs.groupBy("chain_id", "dex_name").agg(F.count(F.lit(1)).alias("legs")).withColumn("folded", fold_name("dex_name"))
    counted = names.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("chain_id", "folded")))
    return counted.where(F.col("_n") >= 2).select("chain_id", "folded", "dex_name", "legs")


def _sides(fine: DataFrame, coarse: DataFrame, keys: list[str]) -> DataFrame:
    """Summed legs and weight of two rollups side by side, and how many rows each has."""
    both = fine.select(*keys, "usage_count", "total_weight", F.lit(True).alias("fine")).unionByName(
        coarse.select(*keys, "usage_count", "total_weight", F.lit(False).alias("fine")))

    def total(column: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0)).cast("long")

    is_fine = F.col("fine")
    return both.groupBy(*keys).agg(
        total("usage_count", is_fine).alias("fine_usage"), total("usage_count", ~is_fine).alias("coarse_usage"),
        total("total_weight", is_fine).alias("fine_weight"), total("total_weight", ~is_fine).alias("coarse_weight"),
        F.count_if(is_fine).alias("_fine"), F.count_if(~is_fine).alias("_coarse"),
    )


def grain_differences(hourly: DataFrame, daily: DataFrame, total: DataFrame) -> DataFrame:
    """Where stored rollups of one grain do not add up to those of the next, as after a day loaded twice or in part.

    Hours are compared with days on the chain-days that both tables have, and
    days with all-time totals for every chain and DEX. A side without rows is 0.
    """
    chain_day = Window.partitionBy("chain_id", "date")
    days = _sides(hourly, daily, ["chain_id", "date", "dex_name"]).withColumns(
        {"_fine": F.sum("_fine").over(chain_day), "_coarse": F.sum("_coarse").over(chain_day)}
    ).where("_fine > 0 and _coarse > 0").withColumn("level", F.lit("hourly_daily"))
    totals = _sides(daily, total, ["chain_id", "dex_name"]).withColumns(
        {"level": F.lit("daily_total"), "date": F.lit(None).cast("date")})
    return days.unionByName(totals).where("fine_usage <> coarse_usage or fine_weight <> coarse_weight").select(
        "level", "chain_id", "date", "dex_name", "fine_usage", "coarse_usage", "fine_weight", "coarse_weight")
