"""Nine hand-checked swaps through every grain, the shares, the totals and the report views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from routestats.functions.share import round_percentage
from routestats.operators import filters, rollups, routes, views
from routestats.operators.sizing import with_ordinal

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _legs(golden, excluded=("X",)):
    return routes.route_legs(filters.keep_swaps(golden, list(excluded), ["bsc", "eth"]))


def _by_key(df, keys, values):
    return {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in df.collect()}


def test_hourly(golden):
    got = _by_key(rollups.usage_hourly(_legs(golden)), ["chain_id", "date", "hour", "dex_name"],
                  ["usage_count", "total_weight", "unique_orders"])
    assert got == {
        ("bsc", D1, 0, "Uni"): (2, 160, 1), ("bsc", D1, 0, "Cake"): (1, 40, 1),
        ("bsc", D1, 1, "Uni"): (1, 100, 1), ("bsc", D1, 1, "Cake"): (1, 100, 1), ("bsc", D1, 1, "Curve"): (1, 100, 1),
        ("bsc", D2, 0, "Uni"): (1, 100, 1), ("bsc", D2, 0, "Cake"): (1, 50, 0),
        ("eth", D1, 0, "Uni"): (1, 100, 1),
    }


def test_daily_with_shares(golden):
    got = _by_key(rollups.usage_daily(_legs(golden)), ["chain_id", "date", "dex_name"],
                  ["usage_count", "total_weight", "unique_orders", "percentage"])
    assert got == {
        ("bsc", D1, "Uni"): (3, 260, 1, Decimal("50.00")),
        ("bsc", D1, "Cake"): (2, 140, 2, Decimal("33.33")),
        ("bsc", D1, "Curve"): (1, 100, 1, Decimal("16.67")),
        ("bsc", D2, "Uni"): (1, 100, 1, Decimal("50.00")),
        ("bsc", D2, "Cake"): (1, 50, 0, Decimal("50.00")),
        ("eth", D1, "Uni"): (1, 100, 1, Decimal("100.00")),
    }


def test_period_counts_distinct_orders_over_the_span(golden):
    got = _by_key(rollups.usage_period(_legs(golden)), ["chain_id", "dex_name"],
                  ["usage_count", "total_weight", "unique_orders", "percentage"])
    assert got == {
        ("bsc", "Uni"): (4, 360, 1, Decimal("50.00")),
        ("bsc", "Cake"): (3, 190, 2, Decimal("37.50")),
        ("bsc", "Curve"): (1, 100, 1, Decimal("12.50")),
        ("eth", "Uni"): (1, 100, 1, Decimal("100.00")),
    }


def test_cumulative_sums_daily_distinct_counts(golden):
    daily = rollups.usage_daily(_legs(golden))
    got = _by_key(rollups.cumulative_from_daily(daily), ["chain_id", "dex_name"],
                  ["usage_count", "total_weight", "unique_orders", "percentage", "first_seen"])
    assert got[("bsc", "Uni")] == (4, 360, 2, Decimal("50.00"), D1)
    assert got[("bsc", "Cake")] == (3, 190, 2, Decimal("37.50"), D1)
    assert got[("bsc", "Curve")] == (1, 100, 1, Decimal("12.50"), D1)
    over = _by_key(rollups.unique_orders_overcount(_legs(golden)), ["chain_id", "dex_name"],
                   ["summed_daily", "exact", "overcount"])
    assert over[("bsc", "Uni")] == (2, 1, 1)
    assert over[("bsc", "Cake")] == (2, 2, 0)


def test_empty_exclusion_list_keeps_null_tokens(golden):
    got = _by_key(rollups.usage_hourly(_legs(golden, excluded=())), ["chain_id", "date", "hour", "dex_name"],
                  ["usage_count"])
    assert got[("bsc", D1, 1, "Uni")] == (3,)


def test_summary_cards_and_dense_series(golden):
    legs = _legs(golden)
    daily = rollups.usage_daily(legs)
    totals = rollups.cumulative_from_daily(daily)
    (cards,) = views.summary_all_time(totals.where("chain_id = 'bsc'")).collect()
    assert (cards.total_usage, cards.total_orders, cards.dex_count) == (8, 5, 3)
    day = _by_key(views.summary_by_day(daily), ["chain_id", "date"], ["total_usage", "total_orders", "dex_count"])
    assert day[("bsc", D1)] == (6, 4, 3)
    series = views.series_daily(daily).where("chain_id = 'bsc'")
    assert series.count() == 6
    zero = series.where("date = DATE'2024-01-02' AND dex_name = 'Curve'").first()
    assert zero.usage_count == 0
    hourly = rollups.usage_hourly(legs)
    assert views.series_hourly(hourly).where("chain_id = 'bsc'").count() == 9
    shares = views.series_daily_share(daily).where("chain_id = 'bsc' AND date = DATE'2024-01-01'").collect()
    assert abs(sum(r.share for r in shares) - 100.0) < 1e-9
    records = _by_key(rollups.records_processed(hourly, daily), ["chain_id", "date"], ["records_processed"])
    assert records[("bsc", D1)] == (8,)


def test_top_k_breaks_ties_by_name(spark):
    totals = spark.createDataFrame(
        [("c", f"d{i:02d}", 10 if i < 16 else 1, 0) for i in range(20)],
        "chain_id string, dex_name string, usage_count long, total_weight long",
    )
    top = views.top_dexes(totals, 15).collect()
    assert [r.dex_name for r in top] == [f"d{i:02d}" for i in range(15)]
    assert [r.rank for r in top] == list(range(1, 16))


def test_round_percentage_is_exact(spark):
    cases = [(201, 20000, "1.01"), (1, 3, "33.33"), (2, 3, "66.67"), (1, 8, "12.50"), (3, 40000, "0.01"),
             (1, 80000, "0.00"), (5, 5, "100.00"), (1, 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "n long, t long")
    got = [r.p for r in df.select(round_percentage("n", "t").alias("p")).collect()]
    assert got == [Decimal(e) if e is not None else None for _, _, e in cases]


def test_ordinal_numbering_matches_a_sort(spark):
    df = spark.range(0, 5000).selectExpr("id % 7 AS a", "id AS b").repartition(5)
    numbered = with_ordinal(df, [df.a.desc(), df.b.asc()])
    rows = numbered.orderBy("ordinal").collect()
    assert [r.ordinal for r in rows] == list(range(1, 5001))
    expected = sorted(((r.a, r.b) for r in rows), key=lambda x: (-x[0], x[1]))
    assert [(r.a, r.b) for r in rows] == expected


def test_wide_series_has_one_column_per_dex(golden):
    daily = rollups.usage_daily(_legs(golden)).where("chain_id = 'bsc'")
    wide = views.series_wide(views.series_daily(daily), ["date"])
    rows = {r.date: (r.Cake, r.Curve, r.Uni) for r in wide.collect()}
    assert wide.columns == ["chain_id", "date", "Cake", "Curve", "Uni"]
    assert rows == {D1: (2, 1, 3), D2: (1, 0, 1)}


def test_merging_days_one_by_one_equals_the_cumulative_rebuild(spark, golden):
    from pyspark.sql import functions as F

    daily = rollups.usage_daily(_legs(golden))
    totals = spark.createDataFrame(
        [], "chain_id string, dex_name string, usage_count long, total_weight long, unique_orders long, "
            "percentage decimal(5,2), first_seen date, last_updated timestamp")
    for day in sorted(r.date for r in daily.select("date").distinct().collect()):
        delta = daily.where(F.col("date") == F.lit(day)).select(
            "chain_id", "dex_name", "usage_count", "total_weight", "unique_orders", F.col("date").alias("delta_first"))
        totals = rollups.merge_totals(totals, delta, F.lit(dt.datetime(2024, 1, 5)))
    cols = ["chain_id", "dex_name", "usage_count", "total_weight", "unique_orders", "percentage", "first_seen"]
    folded = sorted(tuple(r) for r in totals.select(*cols).collect())
    rebuilt = sorted(tuple(r) for r in rollups.cumulative_from_daily(daily).select(*cols).collect())
    assert folded == rebuilt


def test_long_exclusion_lists_are_joined_not_inlined(spark, golden):
    from routestats.config import MAX_INLINE_KEYS

    many = spark.range(MAX_INLINE_KEYS + 5).selectExpr("concat('T', id) AS token").union(
        spark.createDataFrame([("X",)], "token string"))
    inlined = filters.keep_swaps(golden, ["X"], ["bsc", "eth"]).collect()
    joined = filters.keep_swaps(golden, many, ["bsc", "eth"])
    assert "Join" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, inlined), key=repr)


def test_report_data_sets_for_a_chain_and_date(golden):
    from routestats.plans import report

    legs = _legs(golden)
    hourly, daily = rollups.usage_hourly(legs), rollups.usage_daily(legs)
    totals = rollups.cumulative_from_daily(daily)
    sets = report.report_dataset(hourly, daily, totals, "bsc", "2024-01-01")
    (cards,) = sets["summary"].collect()
    assert (cards.total_usage, cards.total_orders, cards.dex_count) == (6, 4, 3)
    assert sets["series_daily"].count() == 3
    assert sets["series_hourly"].count() == 6
    assert [r.dex_name for r in sets["top_dexes"].orderBy("rank").collect()] == ["Uni", "Cake", "Curve"]
    assert {r.date for r in sets["available_dates"].collect()} == {D1, D2}
    all_time = report.report_dataset(hourly, daily, totals, "bsc")
    (cards,) = all_time["summary"].collect()
    assert (cards.total_usage, cards.total_orders, cards.dex_count) == (8, 5, 3)
