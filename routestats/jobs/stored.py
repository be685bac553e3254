"""Jobs over the stored rollup and log tables: report views, coverage and checks.

Where a job's result can be stated in plain SQL, the statement sits next to it
as a constant (``<NAME>_SQL``) over tables named as in the data folder; the
tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routestats.functions.share import round_percentage as pct
from routestats.operators import checks, rollups, runlog, views
from routestats.operators.filters import enabled_chains
from routestats.schemas import STORED_TABLE_NAMES
from routestats.sources.tables import SourceTables


class EmptyRollups(RuntimeError):
    """Raised when a report is asked for and there is nothing stored to show."""


def slice_daily(spark: SparkSession, root: str, chain: str = "eth", date: str | None = "2026-01-20") -> DataFrame:
    """Stored daily rows of one chain for one date (all dates when ``date`` is None)."""
    return views.slice_rollup(SourceTables(spark, root).daily(), chain, date)


SLICE_DAILY_SQL = "SELECT * FROM dex_usage_daily WHERE chain_id = 'eth' AND date = DATE '2026-01-20'"


def slice_hourly(spark: SparkSession, root: str, chain: str = "sol", date: str | None = "2026-02-01") -> DataFrame:
    """Stored hourly rows of one chain for one date (all dates when ``date`` is None)."""
    return views.slice_rollup(SourceTables(spark, root).hourly(), chain, date)


SLICE_HOURLY_SQL = "SELECT * FROM dex_usage_hourly WHERE chain_id = 'sol' AND date = DATE '2026-02-01'"


def slice_total(spark: SparkSession, root: str, chain: str = "base") -> DataFrame:
    """Stored all-time rows of one chain."""
    return views.slice_rollup(SourceTables(spark, root).total(), chain)


SLICE_TOTAL_SQL = "SELECT * FROM dex_usage_total WHERE chain_id = 'base'"


def summary_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, the all-time cards: legs, summed distinct-order counts, DEX rows."""
    return views.summary_all_time(SourceTables(spark, root).total())


SUMMARY_ALL_TIME_SQL = """
SELECT chain_id, CAST(SUM(usage_count) AS BIGINT) AS total_usage,
       CAST(SUM(unique_orders) AS BIGINT) AS total_orders, COUNT(*) AS dex_count
FROM dex_usage_total GROUP BY chain_id
"""


def summary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and date, the day's cards: legs, summed distinct-order counts, DEXes seen."""
    return views.summary_by_day(SourceTables(spark, root).daily())


SUMMARY_BY_DAY_SQL = """
SELECT chain_id, date, CAST(SUM(usage_count) AS BIGINT) AS total_usage,
       CAST(SUM(unique_orders) AS BIGINT) AS total_orders, COUNT(DISTINCT dex_name) AS dex_count
FROM dex_usage_daily GROUP BY chain_id, date
"""


def series_daily(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled date-by-DEX usage per chain for stacked daily charts."""
    return views.series_daily(SourceTables(spark, root).daily())


SERIES_DAILY_SQL = """
WITH dates AS (SELECT DISTINCT chain_id, date FROM dex_usage_daily),
     names AS (SELECT DISTINCT chain_id, dex_name FROM dex_usage_daily),
     vals AS (SELECT chain_id, date, dex_name, SUM(usage_count) AS u FROM dex_usage_daily GROUP BY ALL)
SELECT d.chain_id, d.date, n.dex_name, CAST(COALESCE(v.u, 0) AS BIGINT) AS usage_count
FROM dates d JOIN names n USING (chain_id)
LEFT JOIN vals v ON v.chain_id = d.chain_id AND v.date = d.date AND v.dex_name = n.dex_name
"""


def series_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled hour-by-DEX usage per chain, keyed by an hour label."""
    return views.series_hourly(SourceTables(spark, root).hourly())


SERIES_HOURLY_SQL = """
WITH buckets AS (SELECT DISTINCT chain_id, date, hour FROM dex_usage_hourly),
     names AS (SELECT DISTINCT chain_id, dex_name FROM dex_usage_hourly),
     vals AS (SELECT chain_id, date, hour, dex_name, SUM(usage_count) AS u FROM dex_usage_hourly GROUP BY ALL)
SELECT b.chain_id, strftime(b.date, '%Y-%m-%d') || ' ' || lpad(CAST(b.hour AS VARCHAR), 2, '0') || ':00' AS label,
       n.dex_name, CAST(COALESCE(v.u, 0) AS BIGINT) AS usage_count
FROM buckets b JOIN names n USING (chain_id)
LEFT JOIN vals v ON v.chain_id = b.chain_id AND v.date = b.date AND v.hour = b.hour AND v.dex_name = n.dex_name
"""


def series_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """The daily series with each cell's unrounded share of its chain-day."""
    return views.series_daily_share(SourceTables(spark, root).daily())


SERIES_DAILY_SHARE_SQL = f"""
WITH s AS ({SERIES_DAILY_SQL})
SELECT chain_id, date, dex_name, usage_count,
       CASE WHEN SUM(usage_count) OVER (PARTITION BY chain_id, date) > 0
            THEN 100.0 * usage_count / SUM(usage_count) OVER (PARTITION BY chain_id, date) ELSE 0.0 END AS share
FROM s
"""


def usage_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day usage change per chain and DEX on the zero-filled daily series, for trend lines."""
    return views.usage_trend(SourceTables(spark, root).daily())


USAGE_TREND_DAILY_SQL = f"""
WITH s AS ({SERIES_DAILY_SQL})
SELECT chain_id, date, dex_name, usage_count,
       CAST(COALESCE(LAG(usage_count) OVER (PARTITION BY chain_id, dex_name ORDER BY date), 0) AS BIGINT) AS prev_usage,
       usage_count - CAST(COALESCE(LAG(usage_count) OVER (PARTITION BY chain_id, dex_name ORDER BY date), 0) AS BIGINT)
         AS change
FROM s
"""


def usage_distribution(spark: SparkSession, root: str) -> DataFrame:
    """All-time usage and unrounded share of each DEX within its chain."""
    return views.usage_distribution(SourceTables(spark, root).total())


USAGE_DISTRIBUTION_SQL = """
SELECT chain_id, dex_name, usage_count,
       CASE WHEN SUM(usage_count) OVER (PARTITION BY chain_id) > 0
            THEN 100.0 * usage_count / SUM(usage_count) OVER (PARTITION BY chain_id) ELSE 0.0 END AS share
FROM dex_usage_total
"""


def top_dexes(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` most used DEXes of each chain over all time, ties by name."""
    return views.top_dexes(SourceTables(spark, root).total(), k)


TOP_DEXES_SQL = """
SELECT chain_id, CAST(rank AS INTEGER) AS rank, dex_name, usage_count, total_weight FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY chain_id ORDER BY usage_count DESC, dex_name ASC) AS rank
  FROM dex_usage_total) WHERE rank <= 15
"""


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct dates of the stored daily table."""
    return views.available_dates(SourceTables(spark, root).daily())


AVAILABLE_DATES_SQL = "SELECT DISTINCT date FROM dex_usage_daily ORDER BY date"


def distinct_dexes(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, the stored DEX names numbered by first appearance."""
    return views.distinct_dexes(SourceTables(spark, root).daily())


DISTINCT_DEXES_SQL = """
WITH firsts AS (
  SELECT chain_id, dex_name, MIN(date) AS d FROM dex_usage_daily GROUP BY ALL),
  first_rows AS (
  SELECT f.chain_id, f.dex_name, f.d, MAX(x.usage_count) AS u
  FROM firsts f JOIN dex_usage_daily x ON x.chain_id = f.chain_id AND x.dex_name = f.dex_name AND x.date = f.d
  GROUP BY ALL)
SELECT chain_id, dex_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY chain_id ORDER BY d, u DESC, dex_name) AS INTEGER) AS position
FROM first_rows
"""


def new_dexes_daily(spark: SparkSession, root: str) -> DataFrame:
    """DEXes seen for the first time in the stored daily table, per chain and date."""
    return views.new_dexes(SourceTables(spark, root).daily())


NEW_DEXES_DAILY_SQL = """
SELECT chain_id, date, dex_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count
FROM dex_usage_daily d
WHERE date = (SELECT MIN(date) FROM dex_usage_daily m WHERE m.chain_id = d.chain_id AND m.dex_name = d.dex_name)
GROUP BY chain_id, date, dex_name
"""


def time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Day and hour chart labels for each stored hourly bucket."""
    return views.time_labels(SourceTables(spark, root).hourly())


TIME_LABELS_SQL = """
SELECT DISTINCT chain_id, date, hour, strftime(date, '%Y-%m-%d') AS day_label,
       strftime(date, '%Y-%m-%d') || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM dex_usage_hourly
"""


def ordered_rollups(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily rollup numbered in presentation order."""
    return views.ordered_rollups(SourceTables(spark, root).daily())


ORDERED_ROLLUPS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY chain_id, date, usage_count DESC, dex_name) AS ordinal,
       chain_id, date, dex_name, usage_count, total_weight, unique_orders, percentage
FROM dex_usage_daily
"""


def recent_daily(spark: SparkSession, root: str, chain: str = "bsc", n: int = 10) -> DataFrame:
    """The ``n`` newest stored daily rows of one chain, numbered."""
    return views.recent_daily(SourceTables(spark, root).daily(), chain, n)


RECENT_DAILY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, usage_count DESC, dex_name) AS INTEGER) AS position,
       chain_id, date, dex_name, usage_count, total_weight, unique_orders, percentage
FROM dex_usage_daily WHERE chain_id = 'bsc'
ORDER BY date DESC, usage_count DESC, dex_name LIMIT 10
"""


def last_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of the run log."""
    return runlog.last_run(SourceTables(spark, root).run_log())


LAST_RUN_SQL = """
SELECT run_id, chain_id, run_date, start_time, end_time, status, records_processed, error_message
FROM etl_run_log ORDER BY run_id DESC LIMIT 1
"""


def distinct_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains present in the stored daily table."""
    return views.distinct_chains(SourceTables(spark, root).daily())


DISTINCT_CHAINS_SQL = "SELECT DISTINCT chain_id FROM dex_usage_daily"


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest date, latest date and number of days in the stored daily table."""
    return views.date_coverage(SourceTables(spark, root).daily())


DATE_COVERAGE_SQL = "SELECT MIN(date) AS earliest, MAX(date) AS latest, COUNT(DISTINCT date) AS days FROM dex_usage_daily"


def chain_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: stored daily rows, days and DEXes."""
    return views.chain_coverage(SourceTables(spark, root).daily())


CHAIN_COVERAGE_SQL = """
SELECT chain_id, COUNT(*) AS records, COUNT(DISTINCT date) AS days, COUNT(DISTINCT dex_name) AS dexes
FROM dex_usage_daily GROUP BY chain_id
"""


def _stored(t: SourceTables) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in STORED_TABLE_NAMES}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table."""
    return views.table_row_counts(_stored(SourceTables(spark, root)))


TABLE_ROW_COUNTS_SQL = """
SELECT 'dex_usage_hourly' AS table_name, COUNT(*) AS row_count FROM dex_usage_hourly
UNION ALL SELECT 'dex_usage_daily', COUNT(*) FROM dex_usage_daily
UNION ALL SELECT 'dex_usage_total', COUNT(*) FROM dex_usage_total
UNION ALL SELECT 'etl_run_log', COUNT(*) FROM etl_run_log
"""


def refresh_total_share(spark: SparkSession, root: str) -> DataFrame:
    """Every stored all-time share recomputed against its chain's current total."""
    totals = rollups.refresh_shares(SourceTables(spark, root).total())
    return totals.select("chain_id", "dex_name", "usage_count", "percentage")


REFRESH_TOTAL_SHARE_SQL = """
SELECT chain_id, dex_name, usage_count,
       CAST((20000 * usage_count + SUM(usage_count) OVER w) // (2 * SUM(usage_count) OVER w) / 100 AS DECIMAL(5,2)) AS percentage
FROM dex_usage_total WINDOW w AS (PARTITION BY chain_id)
"""


def round_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily shares recomputed exactly from counts, next to the stored values."""
    daily = SourceTables(spark, root).daily()
    with_total = daily.withColumn("day_total", F.sum("usage_count").over(Window.partitionBy("chain_id", "date")))
    return with_total.select(
        "chain_id", "date", "dex_name", "usage_count", "day_total",
        pct("usage_count", "day_total").alias("percentage"), F.col("percentage").alias("stored_percentage"),
    )


ROUND_PERCENTAGE_SQL = """
SELECT chain_id, date, dex_name, usage_count, CAST(SUM(usage_count) OVER w AS BIGINT) AS day_total,
       CAST((20000 * usage_count + SUM(usage_count) OVER w) // (2 * SUM(usage_count) OVER w) / 100 AS DECIMAL(5,2)) AS percentage,
       percentage AS stored_percentage
FROM dex_usage_daily WINDOW w AS (PARTITION BY chain_id, date)
"""


def usage_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals rebuilt from the stored daily table, with first day seen and share."""
    return rollups.cumulative_from_daily(SourceTables(spark, root).daily()).select(
        "chain_id", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage", "first_seen"
    )


USAGE_CUMULATIVE_SQL = """
WITH t AS (
  SELECT chain_id, dex_name, CAST(SUM(usage_count) AS BIGINT) AS usage_count,
         CAST(SUM(total_weight) AS BIGINT) AS total_weight, CAST(SUM(unique_orders) AS BIGINT) AS unique_orders,
         MIN(date) AS first_seen
  FROM dex_usage_daily GROUP BY chain_id, dex_name)
SELECT chain_id, dex_name, usage_count, total_weight, unique_orders,
       CAST((20000 * usage_count + SUM(usage_count) OVER w) // (2 * SUM(usage_count) OVER w) / 100 AS DECIMAL(5,2)) AS percentage,
       first_seen
FROM t WINDOW w AS (PARTITION BY chain_id)
"""


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table and check: repeated keys and NULLs in required columns."""
    return checks.constraint_violations(_stored(SourceTables(spark, root)))


def audit_stored_grains(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored hourly, daily and all-time rollups disagree."""
    t = SourceTables(spark, root)
    return checks.grain_differences(t.hourly(), t.daily(), t.total())


AUDIT_STORED_GRAINS_SQL = """
WITH days AS (SELECT chain_id, date FROM dex_usage_hourly INTERSECT SELECT chain_id, date FROM dex_usage_daily),
h AS (SELECT chain_id, date, dex_name, SUM(usage_count) AS u, SUM(total_weight) AS w
      FROM dex_usage_hourly SEMI JOIN days USING (chain_id, date) GROUP BY ALL),
d AS (SELECT chain_id, date, dex_name, SUM(usage_count) AS u, SUM(total_weight) AS w
      FROM dex_usage_daily SEMI JOIN days USING (chain_id, date) GROUP BY ALL),
s AS (SELECT chain_id, dex_name, SUM(usage_count) AS u, SUM(total_weight) AS w FROM dex_usage_daily GROUP BY ALL),
t AS (SELECT chain_id, dex_name, SUM(usage_count) AS u, SUM(total_weight) AS w FROM dex_usage_total GROUP BY ALL),
gaps AS (
  SELECT 'hourly_daily' AS level, chain_id, date, dex_name, h.u AS fu, d.u AS cu, h.w AS fw, d.w AS cw
  FROM h FULL JOIN d USING (chain_id, date, dex_name)
  UNION ALL
  SELECT 'daily_total', chain_id, NULL, dex_name, s.u, t.u, s.w, t.w FROM s FULL JOIN t USING (chain_id, dex_name))
SELECT level, chain_id, date, dex_name, CAST(COALESCE(fu, 0) AS BIGINT) AS fine_usage, CAST(COALESCE(cu, 0) AS BIGINT) AS coarse_usage,
       CAST(COALESCE(fw, 0) AS BIGINT) AS fine_weight, CAST(COALESCE(cw, 0) AS BIGINT) AS coarse_weight
FROM gaps WHERE COALESCE(fu, 0) <> COALESCE(cu, 0) OR COALESCE(fw, 0) <> COALESCE(cw, 0)
"""


def report_cards_by_selection(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's cards for every enabled chain, for all time and for each date."""
    t = SourceTables(spark, root)
    return views.report_cards(t.daily(), t.total()).join(enabled_chains(t.chain_config()), "chain_id", "left_semi")


REPORT_CARDS_BY_SELECTION_SQL = """
SELECT chain_id, selection, CAST(SUM(usage_count) AS BIGINT) AS total_usage,
       CAST(SUM(unique_orders) AS BIGINT) AS total_orders, COUNT(DISTINCT dex) AS dex_count
FROM (SELECT chain_id, 'all' AS selection, usage_count, unique_orders, CAST(rowid AS VARCHAR) AS dex
      FROM (SELECT *, ROW_NUMBER() OVER () AS rowid FROM dex_usage_total)
      UNION ALL
      SELECT chain_id, strftime(date, '%Y-%m-%d'), usage_count, unique_orders, dex_name FROM dex_usage_daily)
WHERE chain_id IN (SELECT chain_id FROM chain_config WHERE enabled) GROUP BY chain_id, selection
"""


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Chain-days whose latest logged run did not succeed."""
    return runlog.failed_runs(SourceTables(spark, root).run_log())


FAILED_RUNS_SQL = """
SELECT chain_id, run_date, run_id AS last_run_id, status, error_message FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY chain_id, run_date ORDER BY run_id DESC) AS rn FROM etl_run_log)
WHERE rn = 1 AND status <> 'success'
"""


def run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and status: runs, finished runs, their duration and latest run date."""
    return runlog.run_history_summary(SourceTables(spark, root).run_log())


RUN_HISTORY_SUMMARY_SQL = """
SELECT chain_id, status, COUNT(*) AS runs, COUNT(end_time) AS finished,
       CAST(COALESCE(SUM(epoch_us(end_time) - epoch_us(start_time)) / 1e6, 0) AS DOUBLE) AS total_seconds,
       MAX(run_date) AS last_run_date
FROM etl_run_log GROUP BY chain_id, status
"""


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each chain's stored range without daily rows."""
    return checks.missing_days(SourceTables(spark, root).daily())


MISSING_DAYS_SQL = """
WITH spans AS (SELECT chain_id, MIN(date) AS lo, MAX(date) AS hi FROM dex_usage_daily GROUP BY chain_id),
     days AS (SELECT chain_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT chain_id, date FROM days
EXCEPT SELECT DISTINCT chain_id, date FROM dex_usage_daily
"""


def scan_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily rows of enabled chains; refuses when hourly and daily are both empty."""
    t = SourceTables(spark, root)
    if t.hourly().isEmpty() and t.daily().isEmpty():
        raise EmptyRollups("dex_usage_hourly and dex_usage_daily are both empty")
    return t.daily().join(enabled_chains(t.chain_config()), "chain_id", "left_semi")


SCAN_ROLLUPS_SQL = """
SELECT * FROM dex_usage_daily WHERE chain_id IN (SELECT chain_id FROM chain_config WHERE enabled)
"""
