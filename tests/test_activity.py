"""Usage across days, orders and token pairs, and audits of stored rollups, against plain walks over the same records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import bruteforce as B
from routestats.jobs import outputs, stored, swaps
from routestats.operators import activity, checks, filters, views
from routestats.sources.tables import SourceTables


@pytest.fixture(scope="module")
def walked(spark, sf0001):
    """(record, DEX name) of every leg, read with plain Python."""
    t = SourceTables(spark, sf0001)
    excluded = {r.token for r in t.excluded_tokens().collect()}
    enabled = {r.chain_id for r in t.chain_config().where("enabled").collect()}
    return [(r, B.as_text(e["dex"]).replace('"', ""))
            for r in B.kept([r.asDict() for r in t.swaps().collect()], excluded, enabled)
            for e in B.entries(B.parse(r["request"])) if e.get("dex") is not None]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_usage_by_block_day(spark, sf0001, walked):
    expected = defaultdict(lambda: [0, 0])
    for r, name in walked:
        hour = B.block_hour(r["BlockTime"])
        expected[r["chain"], r["date"], name][0] += 1
        expected[r["chain"], hour and hour.date(), name][1] += 1
    assert _rows(swaps.usage_by_block_day(spark, sf0001)) == sorted(((*k, *v) for k, v in expected.items()), key=repr)


def _weekly(legs, begin, end):
    out = []
    for i in range((end - begin).days + 1):
        day, groups = begin + dt.timedelta(days=i), defaultdict(list)
        for chain, date, order, name in legs:
            if day - dt.timedelta(days=6) <= date <= day:
                groups[chain, day, name].append((order, date))
        out += [(*k, len(v), len({o for o, _ in v if o is not None}), len({d for _, d in v})) for k, v in groups.items()]
    return sorted(out, key=repr)


def test_weekly_active_orders(spark, sf0001, walked):
    legs = [(r["chain"], r["date"], r["orderId"], name) for r, name in walked]
    assert _rows(swaps.weekly_active_orders(spark, sf0001)) == _weekly(legs, swaps.SPAN_BEGIN, swaps.SPAN_END)


def test_weekly_orders_seen_again_at_every_distance(spark):
    day = dt.date(2024, 1, 1)
    legs = [("c", day + dt.timedelta(days=d), order, "Uni") for order, days in
            {"a": [0, 6, 13], "b": [0, 7], "c": [2, 3, 3, 20], "": [5, 11, 30], None: [1, 25]}.items() for d in days]
    frame = spark.createDataFrame(legs, "chain_id string, date date, orderId string, dex_name string")
    begin, end = day + dt.timedelta(days=3), day + dt.timedelta(days=40)
    assert _rows(activity.weekly_active_orders(frame, begin, end)) == _weekly(legs, begin, end)


def test_dex_order_overlap(spark, sf0001, walked):
    orders = defaultdict(set)
    for r, name in walked:
        if r["orderId"] is not None:
            orders[r["chain"], name].add(r["orderId"])
    expected = [(c, a, b, len(x & y), len(x), len(y)) for (c, a), x in orders.items() for (d, b), y in orders.items()
                if c == d and a.encode() < b.encode() and x & y]
    assert expected and _rows(swaps.dex_order_overlap(spark, sf0001)) == sorted(expected, key=repr)


def test_dex_usage_by_pair(spark, sf0001, walked):
    groups, totals = defaultdict(list), defaultdict(int)
    for r, name in walked:
        pair = r["chain"], r["inputToken"], r["outputToken"]
        groups[*pair, name].append(r["orderId"])
        totals[pair] += 1
    expected = [(*k, len(v), len(set(v) - {None}), B.share(len(v), totals[k[:3]])) for k, v in groups.items()]
    assert _rows(swaps.dex_usage_by_pair(spark, sf0001)) == sorted(expected, key=repr)


def test_rollups_that_do_not_add_up_are_listed(spark):
    day = dt.date(2024, 1, 1)
    hourly = spark.createDataFrame([("c", day, 0, "Uni", 2, 5), ("c", day, 1, "Uni", 1, 5), ("c", day, 1, "Cake", 1, 1), ("e", day, 0, "Uni", 9, 9)],
                                   "chain_id string, date date, hour int, dex_name string, usage_count long, total_weight long")
    daily = spark.createDataFrame([("c", day, "Uni", 3, 10), ("c", day, "Curve", 4, 4)],
                                  "chain_id string, date date, dex_name string, usage_count long, total_weight long")
    total = spark.createDataFrame([("c", "Uni", 3, 11), ("c", "Curve", 4, 4)],
                                  "chain_id string, dex_name string, usage_count long, total_weight long")
    assert _rows(checks.grain_differences(hourly, daily, total)) == [
        ("daily_total", "c", None, "Uni", 3, 3, 10, 11),
        ("hourly_daily", "c", day, "Cake", 1, 0, 1, 0), ("hourly_daily", "c", day, "Curve", 0, 4, 0, 4)]


def test_report_of_all_chains_holds_each_view(spark, sf0001):
    panels = outputs.report_all_chains(spark, sf0001).cache()
    cards = stored.report_cards_by_selection(spark, sf0001)
    chain = cards.where("selection = 'all'").first()
    got = {r.item: r.value for r in panels.where("panel = 'cards' and bucket = 'all'").where(panels.chain_id == chain.chain_id).collect()}
    assert got == {c: float(chain[c]) for c in ("total_usage", "total_orders", "dex_count")}
    assert _rows(views.report_card(cards, chain.chain_id)) == [tuple(chain)]
    enabled = filters.enabled_chains(SourceTables(spark, sf0001).chain_config())
    for panel, view, bucket, value in [
        ("usage_by_day", stored.series_daily, "date", "usage_count"), ("share_by_day", stored.series_daily_share, "date", "share"),
        ("usage_by_hour", stored.series_hourly, "label", "usage_count"), ("distribution", stored.usage_distribution, "'all'", "share"),
        ("top", stored.top_dexes, "rank", "usage_count"),
    ]:
        expected = view(spark, sf0001).join(enabled, "chain_id", "left_semi").selectExpr(
            "chain_id", f"cast({bucket} as string)", "dex_name", f"cast({value} as double)")
        assert _rows(panels.where(panels.panel == panel).drop("panel")) == _rows(expected), panel
    panels.unpersist()
