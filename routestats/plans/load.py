"""Loading chain-days of swaps into the stored tables, with one run-log row each.

A load is driven by a list of chain-days: one day, a range, or any set of them,
such as the days that failed. It reads only those days' records (a filter that
prunes folders), parses each payload once, and stores the hourly and daily
figures of all days in one pass (see ``operators.grains``). From these it
replaces the chain-days in both tables, rebuilds the totals from the daily
table and appends the log. If the pass fails, it is tried again chain-day by
chain-day, so one bad file stops nothing but its own day.

A chain-day counts as touched when it has any record: such days are replaced,
and cleared if they no longer yield legs. Chain-days without records keep
their stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.functions.timefmt import day_range, relative_day
from routestats.operators import filters, runlog, views
from routestats.operators.grains import RECORD_COUNTS, daily_of, day_grains, hourly_of, record_counts
from routestats.operators.sizing import broadcast_if_bounded
from routestats.plans.report import ROLLUP_TABLES
from routestats.plans.warehouse import Warehouse, chain_day_keys, stamp
from routestats.session import new_work_dir

ChainDay = tuple[str, dt.date]


@dataclass
class LoadInputs:
    """What a load reads: swap records, exclusions and the enabled chains."""

    swaps: DataFrame
    excluded_tokens: DataFrame | Sequence[str] | None
    chains: Sequence[str]
    record_checks: bool = True


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def records_of(spark: SparkSession, swaps: DataFrame, keys: Iterable[ChainDay]) -> DataFrame:
    """The swap records of some chain-days. Chains and the span of dates are filters, which prune folders; gaps are left out by a join."""
    keys = set(keys)
    chains, dates = {chain for chain, _ in keys}, {date for _, date in keys}
    if not keys:
        return swaps.where(F.lit(False))
    first, last = min(dates), max(dates)
    found = filters.keep_chains(swaps.where(F.col("date").between(F.lit(first), F.lit(last))), chains)
    if len(keys) == len(chains) * ((last - first).days + 1):
        return found
    listed = broadcast_if_bounded(spark.createDataFrame(sorted(keys), "chain string, date date"))
    return found.join(listed, ["chain", "date"], "left_semi")


def compute_days(spark: SparkSession, inputs: LoadInputs, keys: Iterable[ChainDay]) -> DataFrame:
    """Hourly and daily figures and record counts of the given chain-days, stored for the steps that publish them."""
    folder = new_work_dir(spark, "load")
    grains = day_grains(records_of(spark, inputs.swaps, keys), inputs.excluded_tokens)
    grains.write.parquet(folder)
    return spark.read.schema(grains.schema).parquet(folder)


def publish_days(wh: Warehouse, grains: DataFrame, clock: dt.datetime | None = None,
                 tables: Sequence[str] = ("dex_usage_hourly", "dex_usage_daily")) -> dict[ChainDay, int]:
    """Replace the chain-days of ``grains`` in the stored tables; return the hourly and daily rows of each."""
    counts = {(r.chain_id, r.date): r.records_processed for r in record_counts(grains).select("chain_id", "date", "records_processed").collect()}
    present = [key for key, rows in counts.items() if rows]
    for table in tables:
        rows = hourly_of(grains) if table == "dex_usage_hourly" else daily_of(grains)
        wh.replace_chain_days(table, stamp(rows, "created_at", clock), list(counts), present)
    return counts


def _load(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, keys: list[ChainDay], clock: dt.datetime | None) -> dict[ChainDay, int]:
    grains = compute_days(spark, inputs, keys)
    counts = publish_days(wh, grains, clock)
    if inputs.record_checks:
        # Chain-days without records are stored too, with zeros.
        found = record_counts(grains).select(F.col("chain_id").alias("chain"), "date", *RECORD_COUNTS, "legs")
        wh.append_checks(spark.createDataFrame(keys, "chain string, date date").join(found, ["chain", "date"], "left").fillna(0), clock)
    return counts


def load_chain_days(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, keys: DataFrame | Iterable[ChainDay],
                    clock: dt.datetime | None = None, chains: Sequence[str] | None = None) -> DataFrame:
    """Load any set of chain-days in one pass; return the appended log rows, one per chain-day.

    ``keys`` has a ``chain_id`` and a ``date`` for each. Log rows are numbered
    after the stored maximum in (run_date, chain_id) order. ``status`` is
    ``success`` whenever the records were read and rolled up (also with no
    folder or no legs, then 0 records), ``failed`` with the error text when that
    chain-day could not be processed. With ``chains``, only their totals are
    rebuilt. Without keys nothing is changed.
    """
    keys = sorted(set(chain_day_keys(keys)), key=lambda key: key[::-1])
    if not keys:
        return wh.read("etl_run_log").where(F.lit(False))
    start = clock or _now()
    results: dict[ChainDay, int] = {}
    errors: dict[ChainDay, str] = {}
    try:
        results = _load(spark, wh, inputs, keys, clock)
    except Exception:
        for key in keys:
            try:
                results |= _load(spark, wh, inputs, [key], clock)
            except Exception as exc:  # a chain-day's failure is logged, the others still load
                errors[key] = f"{type(exc).__name__}: {exc}"
    wh.rebuild_totals(F.lit(clock).cast("timestamp") if clock else F.current_timestamp(), chains)
    return _log_runs(spark, wh, [(*key, errors.get(key), results.get(key, 0)) for key in keys], start, clock or _now())


def _log_runs(spark: SparkSession, wh: Warehouse, runs: list[tuple[str, dt.date, str | None, int]], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Append a log row for each (chain, date, error, records); return the rows as stored."""
    rows = [(chain, day, "failed" if error else "success", None if error else int(records), error, start, end, end)
            for chain, day, error, records in runs]
    new_runs = spark.createDataFrame(rows, "chain_id string, run_date date, status string, records_processed long, error_message string, "
                                           "start_time timestamp, end_time timestamp, created_at timestamp")
    numbered = runlog.as_log_rows(runlog.next_run_rows(wh.read("etl_run_log"), new_runs, ["run_date", "chain_id"]))
    before = numbered.agg(F.min("run_id")).first()[0]
    wh.append_log(numbered)
    return wh.read("etl_run_log").where(F.col("run_id") >= before)


def load_days(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, begin: str | dt.date, end: str | dt.date,
              clock: dt.datetime | None = None) -> DataFrame:
    """Load every day of ``begin..end`` (inclusive) for every chain; return the appended log rows."""
    first, last = day_range(begin, end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return load_chain_days(spark, wh, inputs, [(chain, day) for day in days for chain in inputs.chains], clock)


def daily_run(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, run_date: str | dt.date,
              clock: dt.datetime | None = None) -> DataFrame:
    """Load one day for every chain: only that day's folders are read."""
    return load_days(spark, wh, inputs, run_date, run_date, clock)


def backfill(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, begin: str | dt.date, end: str | dt.date,
             clock: dt.datetime | None = None) -> DataFrame:
    """Load a whole date range in one pass (no loop over days); the tables end as daily runs would leave them."""
    return load_days(spark, wh, inputs, begin, end, clock)


def backfill_then_report(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, as_of: str | dt.date, days: int,
                         report: bool = True, clock: dt.datetime | None = None) -> DataFrame:
    """Load the ``days`` days before ``as_of``, then return all three rollups in presentation order, or the log rows without a report."""
    log = backfill(spark, wh, inputs, relative_day(as_of, days), relative_day(as_of, 1), clock)
    return views.tables_in_order({name: wh.read(name) for name in ROLLUP_TABLES}) if report else log


def stored_days(swaps: DataFrame, chains: Sequence[str] | None = None) -> DataFrame:
    """(chain_id, date) of every chain-day that has swap records, whatever their payload."""
    return filters.keep_chains(swaps, chains).select(F.col("chain").alias("chain_id"), "date").distinct()


def catch_up(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, as_of: str | dt.date, clock: dt.datetime | None = None) -> DataFrame:
    """After an outage, load every chain-day before ``as_of`` that has records and whose latest run did not succeed, or that never ran.

    Returns the appended log rows. A second call loads only what failed again.
    """
    before, _ = day_range(as_of, as_of)
    latest = wh.read("etl_run_log").groupBy("chain_id", F.col("run_date").alias("date")).agg(F.max_by("status", "run_id").alias("status"))
    days = stored_days(inputs.swaps.where(F.col("date") < F.lit(before)), inputs.chains)
    return load_chain_days(spark, wh, inputs, days.join(latest.where("status = 'success'"), ["chain_id", "date"], "left_anti"), clock)


def load_new_chains(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, chains: Sequence[str], clock: dt.datetime | None = None) -> DataFrame:
    """Load the whole history of newly added chains, enabled or not; other chains keep their rows. Returns the all-time table."""
    load_chain_days(spark, wh, inputs, stored_days(inputs.swaps, chains), clock, chains)
    return wh.read("dex_usage_total")


def repair_stale_days(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, clock: dt.datetime | None = None) -> DataFrame:
    """Compare the stored daily rollup with the records, replace the chain-days that differ, and return the differing rows.

    A row has the stored and the fresh measures of a DEX, NULL on a side that
    lacks it. Only chain-days with both stored rows and records are compared.
    """
    days = stored_days(inputs.swaps, inputs.chains).join(wh.read("dex_usage_daily").select("chain_id", "date").distinct(), ["chain_id", "date"])
    grains = compute_days(spark, inputs, chain_day_keys(days))
    pairs = (("usage_count", "usage"), ("total_weight", "weight"), ("unique_orders", "orders"))
    keys = ["chain_id", "date", "dex_name"]
    old = wh.read("dex_usage_daily").join(grains.select("chain_id", "date").distinct(), ["chain_id", "date"], "left_semi")
    sides = [rows.select(*keys, *[F.col(measure).alias(f"{side}_{name}") for measure, name in pairs])
             for side, rows in (("stored", old), ("fresh", daily_of(grains)))]
    changed = F.lit(False)
    for _, name in pairs:
        changed |= ~F.col(f"stored_{name}").eqNullSafe(F.col(f"fresh_{name}"))
    folder = new_work_dir(spark, "stale-days")
    differences = sides[0].join(sides[1], keys, "full_outer").where(changed)
    # Kept, since the stored side is about to change.
    differences.select(*keys, *[f"{side}_{name}" for _, name in pairs for side in ("stored", "fresh")]).write.parquet(folder)
    differences = spark.read.parquet(folder)
    stale = differences.select("chain_id", "date").distinct()
    if publish_days(wh, grains.join(stale, ["chain_id", "date"], "left_semi"), clock):
        wh.rebuild_totals(F.lit(clock).cast("timestamp") if clock else F.current_timestamp())
    return differences


def replace_chain_day(wh: Warehouse, inputs: LoadInputs, table: str, chain: str, day: str | dt.date,
                      clock: dt.datetime | None = None) -> DataFrame:
    """Replace one chain-day of the hourly or daily table with a fresh rollup, none if the day has no legs; return the table."""
    if table not in ("dex_usage_hourly", "dex_usage_daily"):
        raise ValueError(f"only the hourly and daily tables hold chain-days, not {table}")
    date, _ = day_range(day, day)
    if not publish_days(wh, compute_days(wh.spark, inputs, [(chain, date)]), clock, [table]):
        wh.clear_chain_days(table, [(chain, date)])
    return wh.read(table)


def append_run_log(spark: SparkSession, wh: Warehouse, inputs: LoadInputs, run_date: str | dt.date,
                   clock: dt.datetime | None = None) -> DataFrame:
    """Append one successful run row per chain for ``run_date``; return the whole log.

    ``records_processed`` is the number of hourly plus daily rollup rows the
    day's records give for that chain.
    """
    day, _ = day_range(run_date, run_date)
    start = clock or _now()
    keys = [(chain, day) for chain in sorted(set(inputs.chains))]
    grains = day_grains(records_of(spark, inputs.swaps, keys), inputs.excluded_tokens)
    counts = {r.chain_id: r.records_processed for r in record_counts(grains).select("chain_id", "records_processed").collect()}
    _log_runs(spark, wh, [(chain, day, None, counts.get(chain, 0)) for chain, _ in keys], start, clock or _now())
    return wh.read("etl_run_log")
