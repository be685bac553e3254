"""The JSON-lines feed, file-listing helpers and the streaming jobs (restart safety, equality with batch)."""

from __future__ import annotations

import datetime as dt
import json

from conftest import route

from routestats.jobs import feeds as feed_jobs
from routestats.jobs import streams, swaps
from routestats.schemas import SWAP_LINE
from routestats.sources import lines as L
from routestats.streaming import feeds


def _line(**fields):
    return json.dumps(fields)


def _lines(spark, texts):
    t0 = dt.datetime(2024, 1, 1, 12)
    return spark.createDataFrame([(i, t0, t) for i, t in enumerate(texts)], SWAP_LINE)


def test_line_acceptance_rules(spark):
    # Feed lines made up for the test.
    doc = route([[("Uni", 1)]])
    texts = [
        _line(chain="bsc", date="2024-01-01", hour=5, orderId=123, inputToken="A", outputToken="B", request=doc),
        _line(hour="07", date="2024-01-01", chain="eth", orderId="o2", extra=1),
        _line(chain="bsc", date="2024-01-01", hour=5, orderId=123, inputToken="A", outputToken="B", request=doc),
        _line(chain="bsc", date="2024-02-30", hour=1),
        _line(chain="bsc", date="2024-01-01", hour=24),
        _line(chain="bsc", date="2024-01-01", hour=1.5),
        _line(chain=7, date="2024-01-01", hour=1),
        '{"chain": "bsc", "date": "2024-01-01", "hour": 1',
        "[1, 2]",
    ]
    lines = _lines(spark, texts)
    accepted = sorted((r.chain, r.hour, r.orderId) for r in L.accepted_records(lines).collect())
    assert accepted == [("bsc", 5, "123"), ("eth", 7, "o2")]
    rejected = {r.line_id for r in L.rejected_lines(lines).collect()}
    assert rejected == {3, 4, 5, 6, 7, 8}
    scanned = L.scan_ndjson_lines(lines).collect()
    assert len(scanned) == 7
    assert {r.hour for r in scanned if r.date is None} == {1}


def test_union_matches_columns_by_name(spark, sf0001):
    out = feed_jobs.union_sources(spark, sf0001)
    parquet = swaps.filter_has_request(spark, sf0001).count() + out.where("source = 'parquet' AND request IS NULL").count()
    assert out.where("source = 'parquet'").count() == parquet
    assert set(out.columns) == {"orderId", "inputToken", "outputToken", "request", "BlockTime", "chain", "date", "hour", "source"}


def test_file_paths_give_partition_values(spark, sf0001):
    parts = feed_jobs.partition_date(spark, sf0001)
    bad = parts.where("NOT (file_path LIKE concat('%chain=', chain, '/date=', CAST(date AS STRING), '/%'))")
    assert bad.count() == 0


def test_streamed_hourly_rollup_equals_batch(spark, sf0001):
    streamed = streams.stream_usage_hourly(spark, sf0001)
    batch = swaps.usage_hourly(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_lines_equal_batch_ingest(spark, sf0001):
    streamed = streams.stream_swap_lines_dedup(spark, sf0001)
    batch = feed_jobs.ingest_swap_lines(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_a_restarted_stream_reads_nothing_twice_and_picks_up_new_files(spark, tmp_path):
    source = tmp_path / "in"
    first = _lines(spark, [_line(chain="bsc", date="2024-01-01", hour=1, orderId="a")])
    first.write.parquet(str(source / "batch=1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = feeds.stream_folder(spark, str(source), SWAP_LINE, "*.parquet")
        feeds.run_until_caught_up(feeds.accepted_line_records(feeds.deduplicated_lines(stream)), out, ckpt)
        return spark.read.parquet(out).count()

    assert run() == 1
    assert run() == 1
    second = _lines(spark, [_line(chain="bsc", date="2024-01-01", hour=1, orderId="a"),
                            _line(chain="eth", date="2024-01-02", hour=2, orderId="b")])
    second.write.parquet(str(source / "batch=2"))
    assert run() == 2


def test_ndjson_files_read_like_the_feed_table(spark, tmp_path):
    # Feed lines made up for the test.
    texts = [
        _line(chain="bsc", date="2024-01-01", hour=5, orderId=7, request=route([[("Uni", 1)]])),
        _line(chain="eth", date="2024-13-01", hour="03"),
        "not json",
    ]
    path = tmp_path / "feed.jsonl"
    path.write_text("\n".join(texts) + "\n")
    from_files = sorted((tuple(r) for r in L.read_ndjson(spark, str(path)).collect()), key=repr)
    from_table = sorted((tuple(r) for r in L.scan_ndjson_lines(_lines(spark, texts)).collect()), key=repr)
    assert from_files == from_table
    assert sorted((r[5], r[0], r[6], r[7]) for r in from_files) == [("bsc", "7", dt.date(2024, 1, 1), 5), ("eth", None, None, 3)]


def test_streamed_daily_rollup_of_the_feed_equals_batch(spark, sf0001):
    from routestats.operators import filters, rollups, routes
    from routestats.sources.tables import SourceTables

    t = SourceTables(spark, sf0001)
    kept = filters.keep_swaps(L.accepted_records(t.swap_lines()), t.excluded_tokens(), filters.enabled_chains(t.chain_config()))
    batch = rollups.usage_daily(routes.route_legs(kept))
    streamed = streams.stream_usage_daily_lines(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_listing_and_late_lines_equal_batch(spark, sf0001):
    from pyspark.sql import functions as F

    from routestats.sources.tables import SourceTables

    t = SourceTables(spark, sf0001)
    files = t.swap_files()
    expected = {(r.chain, r.date): (r.n, r.last) for r in files.groupBy("chain", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max("modified_at").cast("timestamp").alias("last")).collect()}
    got = {(r.chain, r.date): (r.files, r.last_modified) for r in streams.stream_touched_days(spark, sf0001).collect()}
    assert got == expected
    parsed = L.parse_lines(t.swap_lines()).where("accepted")
    due = F.timestamp_seconds(F.unix_timestamp(F.col("date").cast("timestamp")) + (F.col("hour") + 25) * 3600)
    expected = {(r.chain, r.date): (r.lines, r.late) for r in parsed.groupBy("chain", "date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("received_at") > due).alias("late")).collect()}
    got = {(r.chain, r.date): (r.lines, r.late) for r in streams.stream_late_lines(spark, sf0001).collect()}
    assert got == expected
    assert sum(late for _, late in got.values()) > 0


def test_union_of_no_sources_is_an_error():
    import pytest

    from routestats.sources.swaps import union_sources

    with pytest.raises(ValueError):
        union_sources([])


def test_report_read_refuses_when_both_rollups_are_empty(spark, tmp_path):
    import pytest

    from routestats.jobs import stored
    from routestats.schemas import CHAIN_CONFIG, DAILY, HOURLY

    spark.createDataFrame([], HOURLY).write.parquet(str(tmp_path / "dex_usage_hourly.parquet"))
    spark.createDataFrame([], DAILY).write.parquet(str(tmp_path / "dex_usage_daily.parquet"))
    spark.createDataFrame([("bsc", "BNB", True, None)], CHAIN_CONFIG).write.parquet(str(tmp_path / "chain_config.parquet"))
    with pytest.raises(stored.EmptyRollups):
        stored.scan_rollups(spark, str(tmp_path))


def test_a_line_delivered_many_times_is_kept_once(spark, tmp_path):
    # Feed lines made up for the test: one line redelivered 500 times among single deliveries.
    hot = _line(chain="bsc", date="2024-01-01", hour=1, orderId="hot")
    texts = [hot] * 500 + [_line(chain="eth", date="2024-01-02", hour=2, orderId=f"o{i}") for i in range(20)]
    _lines(spark, texts).repartition(4).write.parquet(str(tmp_path / "in"))
    stream = feeds.stream_folder(spark, str(tmp_path / "in"), SWAP_LINE, "*.parquet")
    deduped = feeds.deduplicated_lines(stream)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = feeds.run_until_caught_up(feeds.accepted_line_records(deduped), out, ckpt)
    plan = query.lastProgress["stateOperators"]
    assert len(plan) == 2
    rows = spark.read.parquet(out).collect()
    assert sorted(r.orderId for r in rows) == sorted(["hot"] + [f"o{i}" for i in range(20)])
    assert plan[0]["numRowsTotal"] <= 21 + feeds.DEDUP_SPREAD


def test_the_records_of_an_hour_are_stored_together(spark, tmp_path):
    # Feed lines made up for the test.
    texts = [_line(chain="bsc", date="2024-01-01", hour=i % 2, orderId=str(i)) for i in range(200)]
    _lines(spark, texts).write.parquet(str(tmp_path / "swap_lines.parquet"))
    assert streams.stream_swap_lines_dedup(spark, str(tmp_path), str(tmp_path / "work")).count() == 200
    assert len(list((tmp_path / "work" / "records").rglob("*.parquet"))) == 2
