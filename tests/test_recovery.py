"""Nothing is lost when files are old, runs stop half-way, batches repeat or a day is empty."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from conftest import route, swap, swaps_frame

from routestats.plans import ingest, load
from routestats.plans.warehouse import Warehouse
from routestats.streaming import feeds


def test_a_new_file_with_an_old_time_is_streamed(spark, tmp_path):
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    for n, age_days in ((1, 0), (2, 30)):
        spark.range(n).coalesce(1).write.mode("append").parquet(source)
        newest = max((os.path.join(source, f) for f in os.listdir(source) if f.startswith("part")), key=os.path.getctime)
        os.utime(newest, (time.time() - age_days * 86400,) * 2)
        feeds.run_until_caught_up(feeds.stream_folder(spark, source, spark.range(1).schema), sink, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(sink).count() == 3


def test_legs_written_before_a_stop_reach_the_rollup(spark, tmp_path):
    def legs(day, stamp):
        return spark.createDataFrame([("bsc", dt.date(2024, 1, day), 0, f"o{day}", "Uni", 100, stamp)],
                                     "chain_id string, date date, hour int, orderId string, dex_name string, weight int, ingested_at timestamp")

    sink, table = str(tmp_path / "legs"), str(tmp_path / "hourly")
    legs(1, dt.datetime(2024, 1, 1)).write.parquet(sink)  # this run stopped before its refresh
    legs(2, dt.datetime(2024, 1, 2)).write.mode("append").parquet(sink)
    assert feeds.refresh_from_legs_sink(spark, sink, table, "hourly").count() == 2
    legs(2, dt.datetime(2024, 1, 3)).write.mode("append").parquet(sink)
    rows = {r.date.day: r.usage_count for r in feeds.refresh_from_legs_sink(spark, sink, table, "hourly").collect()}
    assert rows == {1: 1, 2: 2}


def test_batches_of_one_hour_add_up_and_may_be_repeated(spark, tmp_path):
    def batch(*orders, bad):
        lines = [json.dumps({"chain": "bsc", "date": "2024-01-01", "hour": 1, "orderId": o}) for o in orders]
        rows = [(i, dt.datetime(2024, 1, 1), line) for i, line in enumerate([*lines, f"{{broken {bad}"], 100 * bad)]
        return spark.createDataFrame(rows, "line_id long, received_at timestamp, line string")

    records, rejects = str(tmp_path / "records"), str(tmp_path / "rejects")
    for lines in (batch("a", "b", "a", bad=1), batch("b", "c", bad=2), batch("b", "c", bad=2)):
        ingest.ingest_lines(lines, records, rejects)
    assert sorted(r.orderId for r in ingest.read_records(spark, records).collect()) == ["a", "b", "c"]
    assert spark.read.parquet(rejects).count() == 2


def test_replacing_a_day_without_swaps_clears_that_day_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    rows = [swap("bsc", f"2024-01-0{d}", 0, "o", route([[("Uni", 100)]])) for d in (1, 2)]
    load.backfill(spark, wh, load.LoadInputs(swaps_frame(spark, rows), None, ["bsc"]), "2024-01-01", "2024-01-02")
    later = load.LoadInputs(swaps_frame(spark, rows[1:]), None, ["bsc"])
    for table in ("dex_usage_hourly", "dex_usage_daily"):
        assert [r.date.day for r in load.replace_chain_day(wh, later, table, "bsc", "2024-01-01").collect()] == [2]
