"""Loads of chosen chain-days: after an outage, for new chains, for stale days and for files not read before."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import route, swap, swaps_frame
from routestats.operators import rollups
from routestats.plans import incremental, load
from routestats.plans.warehouse import Warehouse

CLOCK = dt.datetime(2024, 1, 9, 9)
DAY = {n: dt.date(2024, 1, n) for n in range(1, 6)}
#: A chain whose id looks like a number.
NUMERIC = "056"


def _rows(chain, day, *dexes, order="o"):
    return swap(chain, DAY[day].isoformat(), 3, f"{order}{day}", route([[(dex, 50) for dex in dexes]]))


@pytest.fixture()
def wh(spark, tmp_path):
    made = Warehouse(spark, str(tmp_path / "wh"))
    made.init_tables()
    return made


def _daily(wh):
    return {(r.chain_id, r.date.day, r.dex_name): r.usage_count for r in wh.read("dex_usage_daily").collect()}


def _log(wh):
    return [(r.run_id, r.chain_id, r.run_date.day, r.status, r.records_processed) for r in wh.read("etl_run_log").orderBy("run_id").collect()]


def test_only_days_without_a_successful_latest_run_are_caught_up(spark, wh):
    rows = [_rows(NUMERIC, 1, "Uni"), _rows(NUMERIC, 3, "Uni"), _rows("eth", 1, "Uni"), _rows("eth", 2, "Uni"), _rows("eth", 4, "Uni"),
            swap("eth", "2024-01-03", 1, "o", None), _rows("off", 1, "Uni")]
    log = spark.createDataFrame([(1, "eth", DAY[1], "failed"), (2, "eth", DAY[1], "success"), (3, "eth", DAY[2], "success"), (4, "eth", DAY[2], "failed")],
                                "run_id long, chain_id string, run_date date, status string")
    wh.append_log(log.selectExpr("*", "timestamp'2024-01-05' start_time", "timestamp'2024-01-05' end_time", "0L records_processed",
                                 "'' error_message", "timestamp'2024-01-05' created_at"))
    inputs = load.LoadInputs(swaps_frame(spark, rows), None, ["eth", NUMERIC])
    appended = load.catch_up(spark, wh, inputs, "2024-01-04", CLOCK).orderBy("run_id").collect()
    assert [(r.run_id, r.chain_id, r.run_date.day, r.records_processed) for r in appended] == [
        (5, NUMERIC, 1, 2), (6, "eth", 2, 2), (7, NUMERIC, 3, 2), (8, "eth", 3, 0)]
    assert set(_daily(wh)) == {(NUMERIC, 1, "Uni"), (NUMERIC, 3, "Uni"), ("eth", 2, "Uni")}
    assert {(r.chain, r.date.day) for r in wh.read_checks().collect()} == {(NUMERIC, 1), (NUMERIC, 3), ("eth", 2), ("eth", 3)}
    assert load.catch_up(spark, wh, inputs, "2024-01-04", CLOCK).count() == 0 and len(_log(wh)) == 8


def test_stale_days_are_listed_and_repaired(spark, wh):
    inputs = load.LoadInputs(swaps_frame(spark, [_rows("eth", 1, "Uni"), _rows("eth", 2, "Uni")]), None, ["eth"])
    load.load_days(spark, wh, inputs, "2024-01-01", "2024-01-02", dt.datetime(2024, 1, 2))
    # A second delivery for the first day, and a day that was never loaded.
    late = [_rows("eth", 1, "Cake"), _rows("eth", 1, "Uni", order="p"), _rows("eth", 2, "Uni"), _rows("eth", 3, "Uni")]
    inputs = load.LoadInputs(swaps_frame(spark, late), None, ["eth"])
    found = {tuple(r) for r in load.repair_stale_days(spark, wh, inputs, CLOCK).where("date = date'2024-01-01'").collect()}
    assert found == {("eth", DAY[1], "Cake", None, 1, None, 50, None, 1)}
    assert _daily(wh) == {("eth", 1, "Cake"): 1, ("eth", 1, "Uni"): 1, ("eth", 2, "Uni"): 1}
    stamps = {r.date.day: r.created_at for r in wh.read("dex_usage_daily").collect()}
    assert stamps == {1: CLOCK, 2: dt.datetime(2024, 1, 2)}
    assert {r.dex_name: r.usage_count for r in wh.read("dex_usage_total").collect()} == {"Uni": 2, "Cake": 1}
    assert load.repair_stale_days(spark, wh, inputs, CLOCK).count() == 0


def test_a_new_chain_leaves_the_others_alone(spark, wh):
    load.daily_run(spark, wh, load.LoadInputs(swaps_frame(spark, [_rows("eth", 1, "Uni")]), None, ["eth"]), "2024-01-01", dt.datetime(2024, 1, 2))
    swaps = swaps_frame(spark, [_rows("eth", 1, "Cake"), _rows(NUMERIC, 1, "Uni"), _rows(NUMERIC, 4, "Uni", "Cake")])
    totals = load.load_new_chains(spark, wh, load.LoadInputs(swaps, None, ["eth"]), [NUMERIC], CLOCK)
    assert {(r.chain_id, r.dex_name, r.usage_count, r.last_updated) for r in totals.collect()} == {
        ("eth", "Uni", 1, dt.datetime(2024, 1, 2)), (NUMERIC, "Uni", 2, CLOCK), (NUMERIC, "Cake", 1, CLOCK)}
    assert [run[1:3] for run in _log(wh)] == [("eth", 1), (NUMERIC, 1), (NUMERIC, 4)]


def _files(spark, *names, at=dt.datetime(2024, 1, 5)):
    rows = [(f"chain={chain}/date={DAY[day]}/hour=3/{name}", chain, DAY[day], 3, 9, at) for chain, day, name in names]
    return spark.createDataFrame(rows, "file_path string, chain string, date date, hour int, size_bytes long, modified_at timestamp")


def test_every_file_is_loaded_once_whatever_its_time(spark, wh):
    inputs = load.LoadInputs(swaps_frame(spark, [_rows("eth", 1, "Uni"), _rows("eth", 2, "Uni")]), None, ["eth"])
    first = _files(spark, ("eth", 1, "a.parquet"), ("eth", 1, "b.parquet"), ("eth", 1, "_SUCCESS"), ("eth", 2, ".a.parquet.crc"), ("off", 1, "a.parquet"))
    got = incremental.load_unread_files(spark, wh, inputs, first, CLOCK)
    assert [tuple(r) for r in got.collect()] == [("eth", DAY[1], 2, 2)]
    # Listed later with an older time, and an empty file of a day without records.
    later = first.unionByName(_files(spark, ("eth", 2, "c.parquet"), ("eth", 3, "d.parquet"), at=dt.datetime(2023, 1, 1)))
    got = incremental.load_unread_files(spark, wh, inputs, later, CLOCK)
    assert {tuple(r) for r in got.collect()} == {("eth", DAY[2], 1, 2), ("eth", DAY[3], 1, 0)}
    assert incremental.load_unread_files(spark, wh, inputs, later, CLOCK).count() == 0 and len(_log(wh)) == 3


def test_a_refresh_finds_files_with_the_time_of_its_checkpoint(spark, wh):
    inputs = load.LoadInputs(swaps_frame(spark, [_rows("eth", day, "Uni") for day in (1, 2, 3)]), None, ["eth"])
    old, new = _files(spark, ("eth", 1, "a.parquet"), at=dt.datetime(2024, 1, 1)), _files(spark, ("eth", 2, "b.parquet"))
    refreshed = incremental.incremental_refresh(spark, wh, inputs, old.unionByName(new), checkpoint=dt.datetime(2024, 1, 2), clock=CLOCK)
    assert [r.date for r in refreshed.collect()] == [DAY[2]]
    same_time = old.unionByName(new).unionByName(_files(spark, ("eth", 3, "c.parquet")))
    assert [r.date for r in incremental.incremental_refresh(spark, wh, inputs, same_time, clock=CLOCK).collect()] == [DAY[3]]


def test_one_pass_equals_the_separate_rollups(spark, golden):
    from routestats.operators import checks, filters, grains, routes

    found = grains.day_grains(golden, ["X"])
    legs = routes.route_legs(filters.exclude_tokens(filters.has_request(golden), ["X"]))
    for got, expected in ((grains.hourly_of(found), rollups.usage_hourly(legs)), (grains.daily_of(found), rollups.usage_daily(legs)),
                          (grains.record_counts(found).withColumnRenamed("chain_id", "chain"), checks.validate_swaps(golden, ["X"]))):
        assert sorted(map(tuple, got.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
