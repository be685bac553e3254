"""Exact histories, merged spellings, changed exclusions and plain shares against walks of the legs."""

from __future__ import annotations

import collections
import datetime as dt
import unicodedata

import bruteforce
import pytest
from pyspark.sql import functions as F

from conftest import route, swap, swaps_frame
from routestats.jobs import feeds, stored, summaries, swaps
from routestats.operators import checks, order_days, routes
from routestats.plans import exclusions, load
from routestats.plans.warehouse import Warehouse
from routestats.sources.tables import SourceTables

CLOCK = dt.datetime(2024, 1, 9, 9)


@pytest.fixture(scope="module")
def legs(spark, sf0001):
    """(chain, date, hour, order, DEX, weight) of every leg, walked without Spark."""
    t = SourceTables(spark, sf0001)
    excluded = {r.token for r in t.excluded_tokens().collect()}
    enabled = {r.chain_id for r in t.chain_config().where("enabled").collect()}
    return bruteforce.legs(t.swaps().collect(), excluded, enabled)


def _figures(rows):
    return len(rows), sum(r[5] or 0 for r in rows), len({r[3] for r in rows} - {None})


def _grouped(rows, key):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_totals_as_they_stood_after_each_day(spark, sf0001, legs):
    expected = set()
    for chain, own in _grouped(legs, lambda r: r[0]).items():
        for date in {r[1] for r in own}:
            so_far = [r for r in own if r[1] <= date]
            for name, rows in _grouped(so_far, lambda r: r[4]).items():
                expected.add((chain, date, name, *_figures(rows), bruteforce.share(len(rows), len(so_far)), min(r[1] for r in rows)))
    got = summaries.exact_totals_history(spark, sf0001).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_a_day_stored_again_replaces_its_orders(spark, tmp_path):
    def day(number, *orders):
        return routes.route_legs(swaps_frame(spark, [swap("056", f"2024-01-0{number}", 1, o, route([[("Uni", 5)]])) for o in orders]))

    for part in (day(2, "a", "b"), day(1, "a", None, ""), day(2, "a", "c", "c"), day(1, "a", None, "")):
        order_days.store_order_days(part, str(tmp_path / "orders"))
    history = order_days.totals_history(order_days.read_order_days(spark, str(tmp_path / "orders"))).orderBy("date")
    assert [(r.chain_id, r.date.day, r.usage_count, r.total_weight, r.unique_orders) for r in history.collect()] == [
        ("056", 1, 3, 15, 2), ("056", 2, 6, 30, 3)]


def test_spellings_share_the_most_used_name(spark, sf0001, legs):
    def folded(row):
        return row[0], unicodedata.normalize("NFKC", row[4]).lower().strip()

    names = {key: min((-n, name.encode(), name) for name, n in collections.Counter(r[4] for r in rows).items())[2]
             for key, rows in _grouped(legs, folded).items()}
    days = collections.Counter((r[0], r[1]) for r in legs)
    expected = {(chain, date, name, *_figures(rows), bruteforce.share(len(rows), days[chain, date]), len({r[4] for r in rows}))
                for (chain, date, name), rows in _grouped(legs, lambda r: (r[0], r[1], names[folded(r)])).items()}
    got = summaries.merge_dex_spellings(spark, sf0001).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    variants = {(key[0], key[1], name, n) for key, rows in _grouped(legs, folded).items()
                for name, n in collections.Counter(r[4] for r in rows).items() if len({r[4] for r in rows}) > 1}
    assert {tuple(r) for r in swaps.dex_name_variants(spark, sf0001).collect()} == variants


def test_new_exclusions_reload_only_the_days_that_counted_them(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    rows = [swap("eth", "2024-01-01", 1, "a", route([[("Uni", 50), ("Cake", 50)]]), token_in="NEW"),
            swap("eth", "2024-01-01", 2, "a", route([[("Uni", 50)]])), swap("eth", "2024-01-02", 1, "b", route([[("Uni", 50)]])),
            swap("eth", "2024-01-03", 1, "c", route([[("Uni", 50)]]), token_out="NEW"), swap("off", "2024-01-01", 1, "d", route([[("Uni", 1)]]), "NEW"),
            swap("eth", "2024-01-02", 1, "e", route([[("Uni", 50)]]), token_in="OLD"), swap("eth", "2024-01-02", 1, "f", None, token_in="NEW")]
    first = load.LoadInputs(swaps_frame(spark, rows), ["OLD", "BOTH"], ["eth"])
    load.load_days(spark, wh, first, "2024-01-01", "2024-01-03", dt.datetime(2024, 1, 4))
    listed = spark.createDataFrame([("OLD", None), ("NEW", dt.date(2024, 1, 5)), ("BOTH", dt.date(2024, 1, 5)), ("BOTH", dt.date(2023, 1, 1))],
                                   "token string, added_on date")
    lost = exclusions.apply_exclusion_change(spark, wh, first, listed, "2024-01-05", CLOCK)
    day = {n: dt.date(2024, 1, n) for n in (1, 2, 3)}
    assert {tuple(r) for r in lost.collect()} == {
        ("eth", day[1], "Uni", 2, 1, 1, 1), ("eth", day[1], "Cake", 1, 0, 1, 0), ("eth", day[3], "Uni", 1, 0, 1, 0)}
    assert {(r.date, r.dex_name, r.usage_count, r.created_at.day) for r in wh.read("dex_usage_daily").collect()} == {
        (day[1], "Uni", 1, 9), (day[2], "Uni", 1, 4)}
    assert [(r.dex_name, r.usage_count) for r in wh.read("dex_usage_total").collect()] == [("Uni", 2)]
    assert exclusions.apply_exclusion_change(spark, wh, first, listed, "2024-02-01", CLOCK).count() == 0


def test_shares_of_days_and_of_the_whole_span(spark, sf0001, legs):
    for job, key in ((swaps.share_daily, lambda r: (r[0], r[1])), (swaps.share_period, lambda r: (r[0],))):
        totals = collections.Counter(map(key, legs))
        counts = collections.Counter((*key(r), r[4]) for r in legs)
        expected = {(*group, n, totals[group[:-1]], bruteforce.share(n, totals[group[:-1]])) for group, n in counts.items()}
        assert {tuple(r) for r in job(spark, sf0001).collect()} == expected


def test_both_sources_count_in_one_rollup(spark, sf0001):
    t = SourceTables(spark, sf0001)
    excluded = {r.token for r in t.excluded_tokens().collect()}
    enabled = {r.chain_id for r in t.chain_config().where("enabled").collect()}
    records = t.swaps().collect() + feeds.ingest_swap_lines(spark, sf0001).collect()
    expected = bruteforce.daily(bruteforce.legs(records, excluded, enabled))
    got = feeds.usage_daily_all_sources(spark, sf0001).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_hours_of_a_day_are_filled_for_each_of_its_dexes(spark, sf0001, legs):
    counts = collections.Counter((r[0], r[1], r[2], r[4]) for r in legs)
    hours = {(r[0], r[1], r[2]) for r in legs}
    names = {(r[0], r[1], r[4]) for r in legs}
    expected = {(*hour, name, counts[(*hour, name)]) for hour in hours for *day, name in names if hour[:2] == tuple(day)}
    got = swaps.densify_series(spark, sf0001).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_daily_rows_carry_the_time_of_their_load(spark, sf0001, legs):
    counts = collections.Counter((r[0], r[1], r[4]) for r in legs)
    got = {tuple(r) for r in swaps.audit_timestamps(spark, sf0001).collect()}
    assert got == {(*key, n, dt.datetime(2026, 2, 15, 9)) for key, n in counts.items()}


def test_log_rows_are_numbered_after_the_stored_ones(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    rows = [swap("eth", "2024-01-01", hour, "a", route([[("Uni", 50), ("Cake", 50)]])) for hour in (1, 2)]
    inputs = load.LoadInputs(swaps_frame(spark, rows), None, ["eth", "bsc"])
    for run in (1, 2):
        log = load.append_run_log(spark, wh, inputs, "2024-01-01").orderBy("run_id").collect()
        assert [(r.run_id, r.chain_id, r.status, r.records_processed) for r in log] == [
            (i + 1, ("bsc", "eth")[i % 2], "success", (0, 6)[i % 2]) for i in range(2 * run)]
        assert all(r.start_time <= r.end_time for r in log)
    assert wh.read("dex_usage_daily").count() == 0


def test_broken_tables_are_not_published(spark, sf0001):
    clean = stored.constraint_violations(spark, sf0001)
    assert clean.where("violations > 0").count() == 0 and clean.count() == 4 + 7 + 6 + 5 + 5
    checks.assert_publishable(clean)
    daily = SourceTables(spark, sf0001).table("dex_usage_daily").limit(3)
    uncounted = daily.withColumn("usage_count", F.lit(None).cast("long"))
    found = checks.constraint_violations({"dex_usage_daily": daily.unionByName(uncounted)})
    assert {(r.check, r.violations) for r in found.where("violations > 0").collect()} == {("duplicate_key", 6), ("null:usage_count", 3)}
    with pytest.raises(checks.PublishBlocked, match="usage_count=3"):
        checks.assert_publishable(found)
