"""Loads into the stored tables: replacing chain-days, repeatability, failures, refresh and exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import swaps_frame
from routestats.plans import incremental, load, report
from routestats.plans.warehouse import Warehouse
from routestats.sources.tables import read_swap_records

CLOCK = dt.datetime(2024, 1, 5, 9, 0, 0)
MEASURES = ["chain_id", "date", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage"]


def _write_folders(spark, rows, path):
    swaps_frame(spark, rows).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(path)
    return read_swap_records(spark, path)


def _inputs(swaps, excluded=("X",), chains=("bsc", "eth")):
    return load.LoadInputs(swaps=swaps, excluded_tokens=list(excluded), chains=list(chains))


def _table(wh, name, cols):
    return sorted(tuple(r) for r in wh.read(name).select(*cols).collect())


@pytest.fixture()
def loaded(spark, tmp_path, golden_rows):
    swaps = _write_folders(spark, golden_rows, str(tmp_path / "swaps"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    return wh, swaps


def test_daily_run_reads_one_day_and_logs_each_chain(spark, loaded):
    wh, swaps = loaded
    log = load.daily_run(spark, wh, _inputs(swaps), "2024-01-01", CLOCK)
    rows = sorted((r.run_id, r.chain_id, r.status, r.records_processed) for r in log.collect())
    assert rows == [(1, "bsc", "success", 8), (2, "eth", "success", 2)]
    dates = {r.date for r in wh.read("dex_usage_daily").collect()}
    assert dates == {dt.date(2024, 1, 1)}
    totals = {(r.chain_id, r.dex_name): (r.usage_count, r.first_seen) for r in wh.read("dex_usage_total").collect()}
    assert totals[("bsc", "Uni")] == (3, dt.date(2024, 1, 1))
    checks = {r.chain: (r.rows, r.null_request, r.excluded, r.malformed, r.no_legs, r.legs) for r in wh.read_checks().collect()}
    assert checks == {"bsc": (6, 1, 2, 0, 0, 6), "eth": (1, 0, 0, 0, 0, 1)}


def test_rerun_and_backfill_leave_the_same_tables(spark, tmp_path, loaded):
    wh, swaps = loaded
    inputs = _inputs(swaps)
    load.daily_run(spark, wh, inputs, "2024-01-02", CLOCK)
    load.daily_run(spark, wh, inputs, "2024-01-01", CLOCK)
    load.daily_run(spark, wh, inputs, "2024-01-01", CLOCK)
    other = Warehouse(spark, str(tmp_path / "wh2"))
    other.init_tables()
    log = load.backfill(spark, other, inputs, "2024-01-01", "2024-01-02", CLOCK)
    assert [(r.run_date, r.chain_id) for r in log.orderBy("run_id").collect()] == [
        (dt.date(2024, 1, 1), "bsc"), (dt.date(2024, 1, 1), "eth"), (dt.date(2024, 1, 2), "bsc"), (dt.date(2024, 1, 2), "eth")
    ]
    for name, cols in [("dex_usage_daily", MEASURES), ("dex_usage_hourly", ["chain_id", "date", "hour", "dex_name", "usage_count"]),
                       ("dex_usage_total", ["chain_id", "dex_name", "usage_count", "unique_orders", "percentage", "first_seen"])]:
        assert _table(wh, name, cols) == _table(other, name, cols)
    assert wh.read("etl_run_log").count() == 6


def test_range_is_validated(spark, loaded):
    wh, swaps = loaded
    with pytest.raises(ValueError):
        load.backfill(spark, wh, _inputs(swaps), "2024-01-02", "2024-01-01")
    with pytest.raises(ValueError):
        load.backfill(spark, wh, _inputs(swaps), "2024/01/01", "2024-01-02")


def test_a_day_without_legs_is_cleared_and_missing_folders_keep_rows(spark, loaded):
    wh, swaps = loaded
    load.daily_run(spark, wh, _inputs(swaps), "2024-01-01", CLOCK)
    log = load.daily_run(spark, wh, _inputs(swaps, excluded=("A", "X")), "2024-01-01", CLOCK)
    assert wh.read("dex_usage_daily").where("date = DATE'2024-01-01'").count() == 0
    assert {r.records_processed for r in log.collect()} == {0}
    load.daily_run(spark, wh, _inputs(swaps), "2024-01-01", CLOCK)
    log = load.daily_run(spark, wh, _inputs(swaps.where("chain <> 'eth'")), "2024-01-01", CLOCK)
    assert wh.read("dex_usage_daily").where("chain_id = 'eth'").count() == 1
    assert {(r.chain_id, r.status, r.records_processed) for r in log.collect()} == {("bsc", "success", 8), ("eth", "success", 0)}


def test_one_broken_chain_does_not_stop_the_others(spark, tmp_path, golden_rows):
    path = tmp_path / "swaps"
    swaps_frame(spark, golden_rows).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(str(path))
    broken = path / "chain=eth" / "date=2024-01-01" / "hour=0" / "part-broken.parquet"
    broken.write_bytes(b"this file is made up for the test and is not Parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    log = load.daily_run(spark, wh, _inputs(read_swap_records(spark, str(path))), "2024-01-01", CLOCK)
    status = {r.chain_id: (r.status, r.records_processed) for r in log.collect()}
    assert status["bsc"] == ("success", 8)
    assert status["eth"][0] == "failed"
    assert wh.read("dex_usage_daily").where("chain_id = 'bsc'").count() == 3


def test_replace_keeps_neighbouring_partitions(spark, loaded):
    wh, swaps = loaded
    load.backfill(spark, wh, _inputs(swaps), "2024-01-01", "2024-01-02", CLOCK)
    before = _table(wh, "dex_usage_hourly", ["chain_id", "date", "hour", "dex_name", "usage_count", "created_at"])
    later = dt.datetime(2024, 1, 6)
    after = load.replace_chain_day(wh, _inputs(swaps), "dex_usage_hourly", "bsc", "2024-01-02", later)
    rows = sorted(tuple(r) for r in after.select("chain_id", "date", "hour", "dex_name", "usage_count", "created_at").collect())
    untouched = [r for r in before if not (r[0] == "bsc" and r[1] == dt.date(2024, 1, 2))]
    assert [r for r in rows if not (r[0] == "bsc" and r[1] == dt.date(2024, 1, 2))] == untouched
    assert {r[5] for r in rows if r[0] == "bsc" and r[1] == dt.date(2024, 1, 2)} == {later}


def test_incremental_refresh_resumes_from_its_checkpoint(spark, loaded):
    wh, swaps = loaded
    files = spark.createDataFrame(
        [("chain=bsc/date=2024-01-01/hour=0/a.parquet", "bsc", dt.date(2024, 1, 1), 0, 10, dt.datetime(2024, 1, 1, 1)),
         ("chain=bsc/date=2024-01-02/hour=0/b.parquet", "bsc", dt.date(2024, 1, 2), 0, 10, dt.datetime(2024, 1, 3, 1))],
        "file_path string, chain string, date date, hour int, size_bytes long, modified_at timestamp",
    )
    first = incremental.incremental_refresh(spark, wh, _inputs(swaps), files, checkpoint=dt.datetime(2024, 1, 2), clock=CLOCK)
    assert {r.date for r in first.collect()} == {dt.date(2024, 1, 2)}
    assert incremental.read_checkpoint(spark, wh) == dt.datetime(2024, 1, 3, 1)
    again = incremental.incremental_refresh(spark, wh, _inputs(swaps), files, clock=CLOCK)
    assert again.count() == 0


def test_exports_round_trip(spark, tmp_path):
    # Names with quotes, commas, spaces and an apostrophe, made up for the test.
    names = ['Uni', ' lead space', 'trail ', 'say "hi"', "O'Swap", 'a,b']
    daily = spark.createDataFrame(
        [("bsc", dt.date(2024, 1, 1), n, 1, 2, 3, None, None) for n in names],
        "chain_id string, date date, dex_name string, usage_count long, total_weight long, unique_orders long, "
        "percentage decimal(5,2), created_at timestamp",
    )
    report.export_csv(daily, str(tmp_path / "csv"))
    back = report.read_csv_text(spark, str(tmp_path / "csv"))
    assert sorted(r.dex_name for r in back.collect()) == sorted(names)
    assert {r.percentage for r in back.collect()} == {""}
    report.export_json({"dex_usage_daily": daily}, str(tmp_path / "json"))
    records = [json.loads(r.record) for r in report.read_json_records(spark, str(tmp_path / "json"), ["dex_usage_daily"]).collect()]
    assert sorted(r["dex_name"] for r in records) == sorted(names)
    assert all(r["percentage"] is None and r["date"] == "2024-01-01" for r in records)


def test_refresh_from_arrivals_recomputes_only_new_days(spark, tmp_path, golden_rows):
    root = tmp_path / "swaps"
    first = [r for r in golden_rows if r[6] == dt.date(2024, 1, 1)]
    later = [r for r in golden_rows if r[6] == dt.date(2024, 1, 2)]
    swaps_frame(spark, first).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(str(root))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    inputs = _inputs(read_swap_records(spark, str(root)))
    out = incremental.refresh_from_arrivals(spark, wh, inputs, str(root), CLOCK)
    assert {r.date for r in out.collect()} == {dt.date(2024, 1, 1)}
    swaps_frame(spark, later).drop("source_file").write.mode("append").partitionBy("chain", "date", "hour").parquet(str(root))
    inputs = _inputs(read_swap_records(spark, str(root)))
    out = incremental.refresh_from_arrivals(spark, wh, inputs, str(root), CLOCK)
    assert {r.date for r in out.collect()} == {dt.date(2024, 1, 2)}
    assert incremental.refresh_from_arrivals(spark, wh, inputs, str(root), CLOCK).count() == 0
    assert {r.date for r in wh.read("dex_usage_daily").collect()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}


def test_clearing_a_chain_day_whose_name_needs_escaping(spark, tmp_path):
    # A made-up chain id with characters that folder names escape.
    from routestats.schemas import DAILY

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    day = dt.date(2024, 1, 1)
    odd = "x/y:z"
    rows = spark.createDataFrame([(odd, day, "Uni", 1, 1, 1, None, None), ("bsc", day, "Uni", 2, 2, 2, None, None)], DAILY)
    wh.replace_chain_days("dex_usage_daily", rows, [(odd, day), ("bsc", day)])
    assert wh.read("dex_usage_daily").count() == 2
    wh.replace_chain_days("dex_usage_daily", spark.createDataFrame([], DAILY), [(odd, day)], present=[])
    assert [r.chain_id for r in wh.read("dex_usage_daily").collect()] == ["bsc"]


def test_backfill_then_report_numbers_rows_and_checks_every_chain_day(spark, loaded):
    wh, swaps = loaded
    report = load.backfill_then_report(spark, wh, _inputs(swaps), "2024-01-03", 2, clock=CLOCK)
    daily = report.where("table_name = 'dex_usage_daily'").orderBy("position").collect()
    assert [(r.position, r.chain_id, r.date.day, r.dex_name) for r in daily] == [
        (1, "bsc", 1, "Uni"), (2, "bsc", 1, "Cake"), (3, "bsc", 1, "Curve"),
        (4, "bsc", 2, "Cake"), (5, "bsc", 2, "Uni"), (6, "eth", 1, "Uni")]
    checks = {(r.chain, r.date.day): (r.rows, r.legs) for r in wh.read_checks().collect()}
    assert checks == {("bsc", 1): (6, 6), ("bsc", 2): (2, 2), ("eth", 1): (1, 1), ("eth", 2): (0, 0)}
