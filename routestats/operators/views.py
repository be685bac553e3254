"""Report views over the stored rollups: slices, summary cards, dense series, rankings.

These read the hourly, daily and all-time tables (rollup-sized data), never raw
swaps. Dense series emit one row per observed bucket and DEX of the chain,
which is the size of the chart itself; the DEX names they cross with are
broadcast only after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routestats.config import DEFAULT_TOP_K
from routestats.functions.share import unrounded_share
from routestats.functions.timefmt import day_label, hour_label
from routestats.operators.filters import bounded_values
from routestats.operators.frames import union_all
from routestats.operators.sizing import broadcast_if_bounded, with_ordinal


def slice_rollup(df: DataFrame, chain: str, date: str | dt.date | None = None) -> DataFrame:
    """Rows of one chain, for one date or (``date=None``) all dates."""
    out = df.where(F.col("chain_id") == F.lit(chain))
    if date is not None and "date" in df.columns:
        out = out.where(F.col("date") == F.lit(date).cast("date"))
    return out


def summary_all_time(total: DataFrame) -> DataFrame:
    """Per chain: total legs, summed distinct-order counts (overcounting shared orders), DEX rows."""
    return total.groupBy("chain_id").agg(
        F.sum("usage_count").cast("long").alias("total_usage"),
        F.sum("unique_orders").cast("long").alias("total_orders"),
        F.count(F.lit(1)).alias("dex_count"),
    )


def summary_by_day(daily: DataFrame) -> DataFrame:
    """Per chain and date: legs, summed distinct-order counts, distinct DEX names."""
    return daily.groupBy("chain_id", "date").agg(
        F.sum("usage_count").cast("long").alias("total_usage"),
        F.sum("unique_orders").cast("long").alias("total_orders"),
        F.countDistinct("dex_name").alias("dex_count"),
    )


def _dense(rollup: DataFrame, bucket_cols: list[str], group_cols: list[str]) -> DataFrame:
    """Observed buckets crossed with the DEX names of their group, zero-filled."""
    buckets = rollup.select(*group_cols, *[c for c in bucket_cols if c not in group_cols]).distinct()
    names = broadcast_if_bounded(rollup.select(*group_cols, "dex_name").distinct())
    grid = buckets.join(names, group_cols)
    keys = list(dict.fromkeys([*group_cols, *bucket_cols, "dex_name"]))
    values = rollup.groupBy(*keys).agg(F.sum("usage_count").cast("long").alias("usage_count"))
    return grid.join(values, keys, "left").select(*keys, F.coalesce("usage_count", F.lit(0)).cast("long").alias("usage_count"))


def series_daily(daily: DataFrame) -> DataFrame:
    """Dates of each chain crossed with the chain's DEX names; usage or 0."""
    return _dense(daily, ["date"], ["chain_id"])


def series_hourly(hourly: DataFrame) -> DataFrame:
    """(date, hour) buckets of each chain crossed with its DEX names, keyed by an hour label."""
    dense = _dense(hourly, ["date", "hour"], ["chain_id"])
    return dense.select("chain_id", hour_label(F.col("date"), F.col("hour")).alias("label"), "dex_name", "usage_count")


def usage_trend(daily: DataFrame) -> DataFrame:
    """Day-over-day change of each DEX's usage on the zero-filled daily series.

    ``prev_usage`` is the DEX's usage on the chain's previous day with data (0
    for the chain's first day); each window holds one DEX's days of one chain.
    """
    dense = series_daily(daily)
    w = Window.partitionBy("chain_id", "dex_name").orderBy("date")
    prev = F.coalesce(F.lag("usage_count").over(w), F.lit(0)).cast("long")
    out = dense.withColumn("prev_usage", prev)
    return out.withColumn("change", F.col("usage_count") - F.col("prev_usage"))


def series_wide(series: DataFrame, bucket_cols: list[str], names: list[str] | None = None) -> DataFrame:
    """A long zero-filled series as one column per DEX (the layout of a stacked chart's traces).

    ``names`` lists the DEX columns in order; when omitted the series' names
    are fetched, and a pivot is refused beyond ``MAX_INLINE_KEYS`` names since
    every name becomes a column.
    """
    if names is None:
        names = bounded_values(series, "dex_name")
        if names is None:
            raise ValueError("too many DEX names to pivot into columns")
    wide = series.groupBy("chain_id", *bucket_cols).pivot("dex_name", names).agg(F.sum("usage_count"))
    return wide.fillna(0, subset=list(names))


def series_daily_share(daily: DataFrame) -> DataFrame:
    """The daily series with each cell's unrounded share of its chain-day."""
    dense = series_daily(daily).withColumn("_day_total", F.sum("usage_count").over(Window.partitionBy("chain_id", "date")))
    return dense.withColumn("share", unrounded_share(F.col("usage_count"), F.col("_day_total"))).drop("_day_total")


def densify_hourly(hourly: DataFrame) -> DataFrame:
    """Hours of each chain-day crossed with the DEX names of that chain-day, zero-filled."""
    return _dense(hourly, ["hour"], ["chain_id", "date"]).select("chain_id", "date", "hour", "dex_name", "usage_count")


def usage_distribution(total: DataFrame) -> DataFrame:
    """All-time usage and unrounded share of each DEX within its chain."""
    with_total = total.withColumn("_chain_total", F.sum("usage_count").over(Window.partitionBy("chain_id")))
    share = unrounded_share(F.col("usage_count"), F.col("_chain_total"))
    return with_total.select("chain_id", "dex_name", "usage_count", share.alias("share"))


def top_dexes(total: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most used DEXes per chain; ties go to the smaller name."""
    w = Window.partitionBy("chain_id").orderBy(F.desc("usage_count"), F.asc("dex_name"))
    ranked = total.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("chain_id", "rank", "dex_name", "usage_count", "total_weight")


def available_dates(daily: DataFrame) -> DataFrame:
    return daily.select("date").distinct().orderBy("date")


def distinct_dexes(daily: DataFrame) -> DataFrame:
    """Per chain, DEX names numbered by their first row in (date, usage desc, name) order."""
    first = daily.groupBy("chain_id", "dex_name").agg(
        F.min(F.struct("date", (-F.col("usage_count")).alias("neg_usage"))).alias("first")
    )
    w = Window.partitionBy("chain_id").orderBy("first.date", "first.neg_usage", "dex_name")
    return first.select("chain_id", "dex_name", F.row_number().over(w).alias("position"))


def new_dexes(daily: DataFrame) -> DataFrame:
    """Per chain and date, the DEXes whose first stored day it is, with that day's usage."""
    first = daily.groupBy("chain_id", "dex_name").agg(F.min("date").alias("date"))
    firsts = daily.join(first, ["chain_id", "dex_name", "date"], "left_semi")
    return firsts.groupBy("chain_id", "date", "dex_name").agg(F.sum("usage_count").cast("long").alias("usage_count"))


def time_labels(hourly: DataFrame) -> DataFrame:
    buckets = hourly.select("chain_id", "date", "hour").distinct()
    return buckets.select(
        "chain_id", "date", "hour", day_label(F.col("date")).alias("day_label"),
        hour_label(F.col("date"), F.col("hour")).alias("hour_label"),
    )


def rollup_order() -> list:
    """Presentation order: chain, date, most used first, then name."""
    return [F.asc("chain_id"), F.asc("date"), F.desc("usage_count"), F.asc("dex_name")]


def ordered_rollups(daily: DataFrame) -> DataFrame:
    """Daily rows numbered in presentation order: chain, date, most used first, then name."""
    cols = ["chain_id", "date", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage"]
    return with_ordinal(daily.select(*cols), rollup_order()).select("ordinal", *cols)


def recent_daily(daily: DataFrame, chain: str, n: int = 10) -> DataFrame:
    """The ``n`` newest daily rows of one chain, numbered from 1."""
    order = [F.desc("date"), F.desc("usage_count"), F.asc("dex_name")]
    newest = daily.where(F.col("chain_id") == F.lit(chain)).orderBy(*order).limit(n)
    cols = ["chain_id", "date", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage"]
    # The limit runs first (a distributed top-n), so this window sees at most n rows.
    numbered = newest.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", *cols)


def distinct_chains(daily: DataFrame) -> DataFrame:
    return daily.select("chain_id").distinct()


def date_coverage(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.min("date").alias("earliest"), F.max("date").alias("latest"), F.countDistinct("date").alias("days")
    )


def chain_coverage(daily: DataFrame) -> DataFrame:
    return daily.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("date").alias("days"),
        F.countDistinct("dex_name").alias("dexes"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, from one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(parts)


def report_cards(daily: DataFrame, total: DataFrame) -> DataFrame:
    """The summary cards of every selection with data: each chain with ``all`` and with each of its dates."""
    return summary_all_time(total).withColumn("selection", F.lit("all")).unionByName(
        summary_by_day(daily).withColumn("selection", day_label(F.col("date"))).drop("date")
    ).select("chain_id", "selection", "total_usage", "total_orders", "dex_count")


def report_card(cards: DataFrame, chain: str, date: str | dt.date | None = None) -> DataFrame:
    """The cards of one chain for one date, or for all time."""
    return cards.where((F.col("chain_id") == F.lit(chain)) & (F.col("selection") == F.lit("all" if date is None else str(date))))


def report_panels(hourly: DataFrame, daily: DataFrame, total: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Every figure of the dashboard for all chains given: ``panel, chain_id, bucket, item, value``."""
    def panel(name: str, df: DataFrame, bucket, value: str = "usage_count") -> DataFrame:
        return df.select(F.lit(name).alias("panel"), "chain_id", bucket.cast("string").alias("bucket"),
                         F.col("dex_name").alias("item"), F.col(value).cast("double").alias("value"))

    cards = report_cards(daily, total).withColumnRenamed("selection", "bucket").unpivot(
        ["chain_id", "bucket"], ["total_usage", "total_orders", "dex_count"], "item", "value")
    shares, day = series_daily_share(daily), day_label(F.col("date"))
    return union_all([
        cards.select(F.lit("cards").alias("panel"), "chain_id", "bucket", "item", F.col("value").cast("double").alias("value")),
        panel("usage_by_day", shares, day),
        panel("share_by_day", shares, day, "share"),
        panel("usage_by_hour", series_hourly(hourly), F.col("label")),
        panel("distribution", usage_distribution(total), F.lit("all"), "share"),
        panel("top", top_dexes(total, k), F.col("rank")),
    ])


def tables_in_order(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of several rollups, numbered in each by chain, date, hour, most used first and name."""
    parts = []
    for name, df in tables.items():
        order = [F.desc(c) if c == "usage_count" else F.asc(c)
                 for c in ("chain_id", "date", "hour", "usage_count", "dex_name") if c in df.columns]
        absent = {c: F.lit(None).cast(kind) for c, kind in (("date", "date"), ("hour", "int"), ("percentage", "decimal(5,2)"))
                  if c not in df.columns}
        parts.append(with_ordinal(df, order, "position").withColumns({**absent, "table_name": F.lit(name)}).select(
            "table_name", "position", "chain_id", "date", "hour", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage"))
    return union_all(parts)
