"""Daily summaries, parsed swaps, quality alerts and top pairs against plain walks of the legs."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import pytest

from routestats.jobs import summaries, swaps
from routestats.operators import quality, rollups, routes
from routestats.operators.summaries import read_summaries, store_summaries, weight_quantiles
from routestats.plans.parsed import legs_of_parsed
from routestats.sources.tables import SourceTables


@pytest.fixture(scope="module")
def legs(spark, sf0001):
    return swaps.legs_of(SourceTables(spark, sf0001), ("inputToken", "outputToken")).collect()


def test_cards_of_every_range(spark, sf0001, legs):
    got = {tuple(r[:3]): tuple(r[3:]) for r in summaries.cards_any_range(spark, sf0001).collect()}
    days = [dt.date(2026, 2, d) for d in range(1, 29)]
    by_day = collections.defaultdict(list)
    for leg in legs:
        by_day[leg.chain_id, leg.date].append(leg)
    n = close = 0
    for chain in {chain for chain, _ in by_day}:
        for i, first in enumerate(days):
            own: list = []
            for last in days[i:]:
                own += by_day[chain, last]
                if own:
                    usage, dexes, orders = got[chain, first, last]
                    assert (usage, dexes) == (len(own), len({leg.dex_name for leg in own}))
                    exact = len({leg.orderId for leg in own if leg.orderId is not None})
                    n, close = n + 1, close + (abs(orders - exact) <= max(2, 0.05 * exact))
    assert n == len(got) and close >= 0.95 * n


def test_quantiles_come_from_mergeable_summaries(spark, sf0001, legs, tmp_path):
    groups = collections.defaultdict(list)
    for leg in legs:
        if leg.weight is not None:
            groups[leg.chain_id, leg.dex_name, leg.date].append(leg.weight)
            groups[leg.chain_id, leg.dex_name, None].append(leg.weight)
    rows = summaries.leg_weight_quantiles(spark, sf0001).collect()
    assert {(r.chain_id, r.dex_name, r.date): r.weights for r in rows} == {key: len(weights) for key, weights in groups.items()}
    for r in rows:
        weights = groups[r.chain_id, r.dex_name, r.date]
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert value in weights and sum(w <= value for w in weights) >= (q - 0.01) * len(weights)
            assert sum(w < value for w in weights) <= (q + 0.01) * len(weights)
    # A day that is stored again replaces its part.
    day = spark.createDataFrame([("056", dt.date(2024, 1, 1), "o", "Uni", 5)], "chain_id string, date date, orderId string, dex_name string, weight int")
    for _ in range(2):
        store_summaries(day, str(tmp_path / "s"))
    assert [tuple(r)[:4] for r in weight_quantiles(read_summaries(spark, str(tmp_path / "s"))).where("date is null").collect()] == [("056", "Uni", None, 1)]


def test_parsed_swaps_give_the_same_usage(spark, sf0001):
    t = SourceTables(spark, sf0001)
    stored = summaries.store_parsed_swaps(spark, sf0001)
    assert stored.count() == t.swaps().count()
    legs = legs_of_parsed(stored, t.excluded_tokens(), ["bsc", "eth", "base", "sol"])
    expected = swaps.legs_of(t).select(legs.columns)
    assert legs.exceptAll(expected).count() == expected.exceptAll(legs).count() == 0
    daily = rollups.usage_daily(legs)
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, swaps.usage_daily(spark, sf0001).select(daily.columns).collect()))


def test_top_pairs_equal_the_full_ranking(spark, sf0001, legs):
    counts, orders, totals = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for leg in legs:
        pair = leg.chain_id, leg.inputToken, leg.outputToken
        counts[pair] += 1
        totals[leg.chain_id] += 1
        orders[pair].add(leg.orderId)
    expected = set()
    for chain in totals:
        ranked = sorted((-n, i.encode(), o.encode(), i, o) for (c, i, o), n in counts.items() if c == chain)[:15]
        expected |= {(chain, k, i, o, -n, len(orders[chain, i, o] - {None})) for k, (n, _, _, i, o) in enumerate(ranked, 1)}
    got = summaries.top_token_pairs(spark, sf0001).collect()
    assert {tuple(r)[:6] for r in got} == expected
    assert all(abs(float(r.percentage) - 100 * r.usage_count / totals[r.chain_id]) <= 0.0051 for r in got)


def test_a_jump_is_unusual_and_steady_days_are_not(spark):
    first = dt.date(2024, 1, 1)
    counts = [100, 104, 98, 101, 99, 103, 100, 102, 400, 100, 0, 101]
    rows = [("eth", first + dt.timedelta(days=i), n, 0, 0, 0, 0, 7) for i, n in enumerate(counts) if n]
    table = spark.createDataFrame(rows, "chain string, date date, rows long, null_request long, excluded long, malformed long, no_legs long, legs long")
    chains = spark.createDataFrame([("eth",), ("new",)], "chain_id string")
    got = quality.quality_alerts(table, chains, first, first + dt.timedelta(days=len(counts) - 1)).collect()
    assert {(r.chain_id, r.measure, (r.date - first).days) for r in got if r.unusual} == {("eth", "rows", 8), ("eth", "rows", 10)}
    for r in got:
        if r.chain_id == "eth" and r.measure == "rows":
            at = (r.date - first).days
            week = counts[at - 7:at]
            usual = statistics.median(week)
            assert (r.value, r.usual, r.spread) == (counts[at], usual, statistics.median(abs(n - usual) for n in week))
    assert len(got) == 2 * 6 * 5


def test_an_object_of_plans_keeps_its_order(spark):
    text = '{"swapInfo": {"routePlans": {"b": {"subRouters": [{"dexes": [{"dex": "Z", "weight": "7.5"}, 3]}]}, "a": {"subRouters": [{}, {"dexes": [{"dex": "Y"}]}]}}}}'
    docs = spark.createDataFrame([(text,), (None,), ("{}",), ("{broken",)], "request string")
    from routestats.functions.json_route import parse_document

    got = [r.legs and [tuple(leg) for leg in r.legs] for r in docs.select(
        routes.leg_array(parse_document("request"), "request").alias("legs")).collect()]
    assert got == [[(0, 0, "Z", 8), (1, 1, "Y", None)], None, [], None]
