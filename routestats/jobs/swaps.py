"""Jobs over the raw swap records: flattening, rollups, shares and record checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.functions.timefmt import hour_bucket, parse_block_time, relative_day as _relative_day
from routestats.operators import activity, checks, filters, rollups, routes, views
from routestats.plans import ingest
from routestats.session import new_work_dir
from routestats.sources.swaps import scan_date_range as _scan_date_range
from routestats.sources.tables import SourceTables

# The month the swap folders cover; availability is reported for every day of it.
SPAN_BEGIN = dt.date(2026, 2, 1)
SPAN_END = dt.date(2026, 2, 28)


def kept_swaps(t: SourceTables) -> DataFrame:
    """Records of enabled chains with a payload and allowed tokens."""
    return filters.keep_swaps(t.swaps(), t.excluded_tokens(), filters.enabled_chains(t.chain_config()))


def legs_of(t: SourceTables, extra: tuple[str, ...] = ()) -> DataFrame:
    """Legs of the kept records of a data folder (``extra`` record columns carried along)."""
    return routes.route_legs(kept_swaps(t), extra)


def route_legs(spark: SparkSession, root: str) -> DataFrame:
    """One row per DEX leg of every kept swap."""
    return legs_of(SourceTables(spark, root))


def explode_route_plans(spark: SparkSession, root: str) -> DataFrame:
    """One row per route plan with its sub-router count."""
    return routes.explode_route_plans(kept_swaps(SourceTables(spark, root)))


def explode_sub_routers(spark: SparkSession, root: str) -> DataFrame:
    """One row per sub-router with its DEX entry count."""
    return routes.explode_sub_routers(kept_swaps(SourceTables(spark, root)))


def usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, date, hour and DEX: legs, summed weight and exact distinct orders."""
    return rollups.usage_hourly(legs_of(SourceTables(spark, root)))


def usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per chain, date and DEX, legs, weight, distinct orders and share of the day."""
    return rollups.usage_daily(legs_of(SourceTables(spark, root)))


def usage_period(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and DEX over the whole span: legs, weight, exact distinct orders and share of the chain."""
    return rollups.usage_period(legs_of(SourceTables(spark, root)))


def share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each DEX's share of its chain-day's legs, with the day's total."""
    return rollups.share_daily(legs_of(SourceTables(spark, root)))


def usage_hourly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each DEX's share of a chain-hour's legs (the hourly counterpart of the daily share)."""
    return rollups.share_hourly(legs_of(SourceTables(spark, root)))


def chain_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and day: legs, exact distinct orders across DEXes, DEXes used."""
    return rollups.chain_day_summary(legs_of(SourceTables(spark, root)))


def share_period(spark: SparkSession, root: str) -> DataFrame:
    """Each DEX's share of its chain's legs over the whole span, with the chain's total."""
    return rollups.share_period(legs_of(SourceTables(spark, root)))


def unique_orders_overcount(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and DEX: summed daily distinct orders against the exact span count."""
    return rollups.unique_orders_overcount(legs_of(SourceTables(spark, root)))


def approx_unique_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup with a sketch estimate of distinct orders, for very long spans."""
    return rollups.approx_orders(legs_of(SourceTables(spark, root)), rollups.DAILY_KEYS)


def approx_unique_orders_period(spark: SparkSession, root: str) -> DataFrame:
    """The period rollup with a sketch estimate of distinct orders."""
    return rollups.approx_orders(legs_of(SourceTables(spark, root)), rollups.PERIOD_KEYS)


def records_processed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly plus daily rollup rows per chain and day, from the hourly rollup alone.

    A daily row exists exactly when its DEX has an hourly row that day, so the
    daily count is the number of distinct names among the day's hourly rows.
    """
    return rollups.records_from_hourly(rollups.usage_hourly(legs_of(SourceTables(spark, root))))


def densify_series(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rollup zero-filled: each chain-day's hours crossed with that day's DEX names."""
    # The grid reads the rollup three times, so that it is stored first and payloads are parsed once.
    folder = new_work_dir(spark, "hourly-usage")
    rollups.usage_hourly(legs_of(SourceTables(spark, root))).write.parquet(folder)
    return views.densify_hourly(spark.read.parquet(folder))


def audit_timestamps(spark: SparkSession, root: str, clock: str = "2026-02-15 09:00:00") -> DataFrame:
    """Daily rows stamped with an injected load time."""
    daily = rollups.usage_daily(legs_of(SourceTables(spark, root)))
    return daily.select("chain_id", "date", "dex_name", "usage_count", F.lit(clock).cast("timestamp").alias("created_at"))


def fold_daily_merges(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals as merging each day's rollup of February 2026 in date order would leave them."""
    daily = rollups.usage_daily(legs_of(SourceTables(spark, root)).where("date between '2026-02-01' and '2026-02-28'"))
    return rollups.fold_daily_merges(daily)


def json_path(spark: SparkSession, root: str) -> DataFrame:
    """Per kept record, how many plans its route path holds (NULL when absent or not a collection)."""
    return routes.json_path_counts(kept_swaps(SourceTables(spark, root)))


def leg_weight(spark: SparkSession, root: str) -> DataFrame:
    """Each leg's raw weight text next to the whole number the rollups use."""
    return routes.leg_weights(kept_swaps(SourceTables(spark, root)))


def clean_dex_name(spark: SparkSession, root: str) -> DataFrame:
    """Every raw DEX value of the legs next to its cleaned grouping name."""
    return routes.dex_name_mapping(kept_swaps(SourceTables(spark, root)))


def filter_named_legs(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and date: DEX entries, those naming a leg, and those dropped."""
    return routes.named_leg_counts(kept_swaps(SourceTables(spark, root)))


def route_shape_counts(spark: SparkSession, root: str) -> DataFrame:
    """Swaps per chain by number of plans and number of legs."""
    return routes.route_shapes(kept_swaps(SourceTables(spark, root)))


def usage_block_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup keyed by the swap's block time truncated to the hour."""
    legs = legs_of(SourceTables(spark, root), ("BlockTime",))
    timed = legs.withColumn("block_hour", hour_bucket(parse_block_time(F.col("BlockTime"))))
    return rollups.block_hour_rollup(timed)


def usage_by_block_day(spark: SparkSession, root: str) -> DataFrame:
    """Each DEX's daily legs by folder date next to those by block time."""
    return activity.usage_by_block_day(legs_of(SourceTables(spark, root), ("BlockTime",)))


def weekly_active_orders(spark: SparkSession, root: str, begin: dt.date = SPAN_BEGIN, end: dt.date = SPAN_END) -> DataFrame:
    """Trailing seven-day legs and exact distinct orders per chain and DEX, for every date."""
    return activity.weekly_active_orders(legs_of(SourceTables(spark, root)), begin, end)


def dex_order_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many orders each two DEXes of a chain share."""
    return activity.dex_order_overlap(legs_of(SourceTables(spark, root)))


def dex_usage_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Which DEXes carry each token pair, and with what share of its legs."""
    return activity.dex_usage_by_pair(legs_of(SourceTables(spark, root), ("inputToken", "outputToken")))


def dex_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """DEX names that differ only by case, surrounding spaces or Unicode form, per chain."""
    return checks.dex_name_variants(legs_of(SourceTables(spark, root)))


def scan_partitioned(spark: SparkSession, root: str, chain: str = "sol") -> DataFrame:
    """Every record of one chain, all dates and hours."""
    return SourceTables(spark, root).swaps().where(F.col("chain") == F.lit(chain)).drop("source_file")


def scan_date_range(spark: SparkSession, root: str, begin: str = "2026-02-10 00:00:00",
                    end: str = "2026-02-12 00:00:00") -> DataFrame:
    """Whole days from begin's date to end's date inclusive."""
    return _scan_date_range(SourceTables(spark, root).swaps(), begin, end).drop("source_file")


def filter_has_request(spark: SparkSession, root: str) -> DataFrame:
    """Records that carry a route payload."""
    return filters.has_request(SourceTables(spark, root).swaps()).drop("source_file")


def exclude_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Records whose tokens are present and not on the exclusion list."""
    t = SourceTables(spark, root)
    return filters.exclude_tokens(t.swaps(), t.excluded_tokens()).drop("source_file")


def project_chain(spark: SparkSession, root: str) -> DataFrame:
    """Kept records tagged with their chain, with only the columns the rollups need."""
    return filters.project_chain(kept_swaps(SourceTables(spark, root)))


def relative_day(spark: SparkSession, root: str, as_of: str = "2026-02-15", days_back: int = 1) -> DataFrame:
    """Records per chain on the day lying ``days_back`` days before ``as_of``."""
    day = _relative_day(as_of, days_back)
    swaps = SourceTables(spark, root).swaps().where(F.col("date") == F.lit(day))
    return swaps.groupBy("chain", "date").agg(F.count(F.lit(1)).alias("swaps"))


def time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Records per chain and block-time hour (NULL for unreadable times)."""
    swaps = SourceTables(spark, root).swaps()
    bucketed = swaps.select("chain", hour_bucket(parse_block_time(F.col("BlockTime"))).alias("block_hour"))
    return bucketed.groupBy("chain", "block_hour").agg(F.count(F.lit(1)).alias("swaps"))


def validate_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and date: rows, NULL payloads, excluded, malformed and leg-less records, legs."""
    t = SourceTables(spark, root)
    return checks.validate_swaps(t.swaps(), t.excluded_tokens())


def quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Malformed payloads written to a quarantine folder apart from the clean data, read back."""
    work = new_work_dir(spark, "quarantine")
    ingest.quarantine_malformed(SourceTables(spark, root).swaps(), work)
    return spark.read.parquet(work)


def duplicate_swap_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records that occur more than once with identical values, with copies and files."""
    return checks.duplicate_records(SourceTables(spark, root).swaps())


def late_block_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records whose block time lies outside their hour folder, with the lag in seconds."""
    return checks.late_block_rows(SourceTables(spark, root).swaps())


def unconfigured_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains with data but not enabled, and enabled chains without data."""
    t = SourceTables(spark, root)
    return checks.unconfigured_chains(t.swaps(), t.chain_config())


def source_availability(spark: SparkSession, root: str, begin: dt.date = SPAN_BEGIN, end: dt.date = SPAN_END) -> DataFrame:
    """Per enabled chain and day of the span: whether records exist and in how many files."""
    t = SourceTables(spark, root)
    return checks.source_availability(t.swaps(), filters.enabled_chains(t.chain_config()), begin, end)


# SQL statements of the record-level jobs that need no JSON, over tables named as in the data folder.
_RECORD_COLUMNS_SQL = "orderId, inputToken, outputToken, request, BlockTime, chain, date, hour"
_ALLOWED_TOKENS_SQL = (
    "inputToken IS NOT NULL AND outputToken IS NOT NULL"
    " AND inputToken NOT IN (SELECT token FROM excluded_tokens WHERE token IS NOT NULL)"
    " AND outputToken NOT IN (SELECT token FROM excluded_tokens WHERE token IS NOT NULL)"
)
_BLOCK_TIME_SQL = r"""CASE
  WHEN regexp_full_match(BlockTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(BlockTime, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(BlockTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    THEN TRY_CAST(replace(replace(BlockTime, 'T', ' '), 'Z', '') AS TIMESTAMP)
END"""

SCAN_PARTITIONED_SQL = f"SELECT {_RECORD_COLUMNS_SQL} FROM swaps WHERE chain = 'sol'"
SCAN_DATE_RANGE_SQL = f"SELECT {_RECORD_COLUMNS_SQL} FROM swaps WHERE date BETWEEN DATE '2026-02-10' AND DATE '2026-02-12'"
FILTER_HAS_REQUEST_SQL = f"SELECT {_RECORD_COLUMNS_SQL} FROM swaps WHERE request IS NOT NULL"
EXCLUDE_TOKENS_SQL = f"SELECT {_RECORD_COLUMNS_SQL} FROM swaps WHERE {_ALLOWED_TOKENS_SQL}"
PROJECT_CHAIN_SQL = f"""
SELECT chain AS chain_id, date, hour, orderId, request FROM swaps
WHERE chain IN (SELECT chain_id FROM chain_config WHERE enabled) AND request IS NOT NULL AND {_ALLOWED_TOKENS_SQL}
"""
RELATIVE_DAY_SQL = "SELECT chain, date, COUNT(*) AS swaps FROM swaps WHERE date = DATE '2026-02-14' GROUP BY chain, date"
TIME_BUCKET_SQL = f"""
SELECT chain, CAST(date_trunc('hour', {_BLOCK_TIME_SQL}) AS TIMESTAMP) AS block_hour, COUNT(*) AS swaps
FROM swaps GROUP BY ALL
"""
LATE_BLOCK_ROWS_SQL = f"""
WITH t AS (SELECT chain, date, hour, orderId, {_BLOCK_TIME_SQL} AS block_time,
                  CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS start FROM swaps)
SELECT chain, date, hour, orderId, block_time,
       CAST(trunc((epoch_us(start) - epoch_us(block_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM t WHERE block_time IS NOT NULL AND (block_time < start OR block_time >= start + INTERVAL 1 HOUR)
"""
DUPLICATE_SWAP_ROWS_SQL = f"""
SELECT chain, date, hour, orderId, request, COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM swaps GROUP BY {_RECORD_COLUMNS_SQL} HAVING COUNT(*) > 1
"""
UNCONFIGURED_CHAINS_SQL = """
SELECT chain, 'not_enabled' AS issue, COUNT(*) AS swaps FROM swaps
WHERE chain NOT IN (SELECT chain_id FROM chain_config WHERE enabled) GROUP BY chain
UNION ALL
SELECT chain_id, 'no_data', 0 FROM chain_config WHERE enabled AND chain_id NOT IN (SELECT DISTINCT chain FROM swaps)
"""
SOURCE_AVAILABILITY_SQL = """
WITH grid AS (
  SELECT c.chain_id, CAST(d AS DATE) AS date
  FROM (SELECT DISTINCT chain_id FROM chain_config WHERE enabled) c,
       unnest(generate_series(DATE '2026-02-01', DATE '2026-02-28', INTERVAL 1 DAY)) AS g(d)),
files AS (SELECT chain, date, COUNT(DISTINCT source_file) AS n FROM swaps GROUP BY chain, date)
SELECT g.chain_id, g.date, COALESCE(f.n, 0) > 0 AS has_data, CAST(COALESCE(f.n, 0) AS BIGINT) AS file_count
FROM grid g LEFT JOIN files f ON f.chain = g.chain_id AND f.date = g.date
"""
