"""Jobs that store something small or typed once and answer from it: daily summaries and parsed swaps; alerts and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routestats.jobs.swaps import SPAN_BEGIN, SPAN_END, kept_swaps, legs_of
from routestats.operators import activity, checks, filters, order_days, quality, summaries
from routestats.plans.parsed import read_parsed, store_parsed
from routestats.session import new_work_dir
from routestats.sources.tables import SourceTables


def _stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    folder = new_work_dir(spark, "daily-summaries")
    summaries.store_summaries(legs_of(SourceTables(spark, root)), folder)
    return summaries.read_summaries(spark, folder)


def cards_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Legs, DEXes and distinct orders of each chain for every range of dates, from stored daily summaries."""
    return summaries.cards_of_ranges(_stored_summaries(spark, root), SPAN_BEGIN, SPAN_END)


def leg_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How large a part of a split each DEX gets, per day and over all days, from stored daily summaries."""
    return summaries.weight_quantiles(_stored_summaries(spark, root))


def load_quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts of each chain-day next to those of the week before."""
    t = SourceTables(spark, root)
    chains = filters.enabled_chains(t.chain_config())
    counts = checks.validate_swaps(filters.keep_chains(t.swaps(), chains), t.excluded_tokens())
    return quality.quality_alerts(counts, chains, SPAN_BEGIN, SPAN_END)


def store_parsed_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Every swap record with its legs as a typed array, stored and read back."""
    folder = new_work_dir(spark, "parsed-swaps")
    store_parsed(SourceTables(spark, root).swaps(), folder)
    return read_parsed(spark, folder)


def top_token_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most routed token pairs of each chain."""
    return activity.top_token_pairs(kept_swaps(SourceTables(spark, root)))


def _stored_orders(spark: SparkSession, root: str) -> DataFrame:
    folder = new_work_dir(spark, "order-days")
    order_days.store_order_days(legs_of(SourceTables(spark, root)), folder)
    return order_days.read_order_days(spark, folder)


def exact_totals_history(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals with exact distinct orders as they stood after each day, from the stored orders of every day."""
    return order_days.totals_history(_stored_orders(spark, root))


def merge_dex_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup with all spellings of a DEX under the most used one."""
    return order_days.usage_by_common_name(_stored_orders(spark, root))
