"""Flattening irregular route documents: which entries become legs, and with what name and weight."""

from __future__ import annotations

import json

import pytest

from conftest import swap, swaps_frame

from routestats.operators import filters, rollups, routes


def _legs(spark, requests):
    rows = [swap("bsc", "2024-01-01", 0, f"o{i}", r) for i, r in enumerate(requests)]
    kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
    return sorted((r.orderId, r.dex_name, r.weight) for r in routes.route_legs(kept).collect())


def _doc(dexes):
    return json.dumps({"swapInfo": {"routePlans": [{"subRouters": [{"dexes": dexes}]}]}})


def test_weights_are_numbers_or_numeric_text_rounded_half_up(spark):
    legs = _legs(spark, [
        _doc([{"dex": "A", "weight": "60"}]),
        _doc([{"dex": "A", "weight": 33.5}]),
        _doc([{"dex": "A", "weight": -33.5}]),
        _doc([{"dex": "A", "weight": "abc"}]),
        _doc([{"dex": "A"}]),
        _doc([{"dex": "A", "weight": 1e20}]),
        _doc([{"dex": "A", "weight": True}]),
    ])
    assert legs == [("o0", "A", 60), ("o1", "A", 34), ("o2", "A", -34), ("o3", "A", None),
                    ("o4", "A", None), ("o5", "A", None), ("o6", "A", None)]


def test_group_of_unknown_weights_sums_to_zero(spark):
    rows = [swap("bsc", "2024-01-01", 0, "o1", _doc([{"dex": "A", "weight": "n/a"}]))]
    legs = routes.route_legs(filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"]))
    (row,) = rollups.usage_daily(legs).collect()
    assert (row.usage_count, row.total_weight, row.unique_orders) == (1, 0, 1)


def test_names_keep_their_text_but_lose_double_quotes(spark):
    legs = _legs(spark, [
        _doc([{"dex": None, "weight": 1}]),
        _doc([{"weight": 1}]),
        _doc([{"DEX": "Upper", "weight": 1}]),
        _doc([{"dex": 7, "weight": 1}]),
        _doc([{"dex": 'a"b', "weight": 1}]),
        _doc([{"dex": "O'Swap", "weight": 1}]),
        _doc([{"dex": "Uni ", "weight": 1}, {"dex": "uni", "weight": 1}]),
    ])
    assert legs == [("o3", "7", 1), ("o4", "ab", 1), ("o5", "O'Swap", 1), ("o6", "Uni ", 1), ("o6", "uni", 1)]


def test_missing_or_odd_collections(spark):
    as_object = json.dumps({"swapInfo": {"routePlans": {
        "1": {"subRouters": [{"dexes": [{"dex": "B", "weight": 2}]}]},
        "0": {"subRouters": [{"dexes": [{"dex": "A", "weight": 1}]}]},
    }}})
    legs = _legs(spark, [
        _doc([]),
        json.dumps({"swapInfo": {}}),
        json.dumps({"swapInfo": {"routePlans": [{"subRouters": [{}]}]}}),
        _doc([5, {"dex": "A", "weight": 1}, "x", None]),
        as_object,
        json.dumps({"swapInfo": {"routePlans": "none"}}),
    ])
    assert legs == [("o3", "A", 1), ("o4", "A", 1), ("o4", "B", 2)]


def test_malformed_documents_give_no_legs(spark):
    good = _doc([{"dex": "A", "weight": 1}])
    legs = _legs(spark, [
        good[:-5],
        "{'swapInfo': {'routePlans': [{'subRouters': [{'dexes': [{'dex': 'A', 'weight': 1}]}]}]}}",
        '{"swapInfo": {"routePlans": [{"subRouters": [{"dexes": [{"dex": "A", "dex": "B"}]}]}]}}',
        good + " trailing",
        good + good,
        "",
        good,
    ])
    assert legs == [("o6", "A", 1)]


def test_plan_positions_follow_the_document_for_object_plans(spark):
    doc = json.dumps({"swapInfo": {"routePlans": {
        "1": {"subRouters": [{"dexes": []}, {"dexes": [1, 2]}]},
        "0": {"subRouters": []},
        "10": {"subRouters": "x"},
        "2": 5,
    }}})
    rows = [swap("bsc", "2024-01-01", 0, "o1", doc)]
    kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
    plans = sorted((r.plan_index, r.sub_router_count) for r in routes.explode_route_plans(kept).collect())
    assert plans == [(0, 2), (1, 0), (2, None), (3, None)]
    routers = sorted((r.plan_index, r.router_index, r.dex_entry_count) for r in routes.explode_sub_routers(kept).collect())
    assert routers == [(0, 0, 0), (0, 1, 2)]
    (count,) = routes.json_path_counts(kept).collect()
    assert count.plan_count == 4


def test_plan_count_is_null_when_the_path_is_absent(spark):
    rows = [
        swap("bsc", "2024-01-01", 0, "o1", json.dumps({"swapInfo": {"routePlans": [1, 2, 3]}})),
        swap("bsc", "2024-01-01", 0, "o2", json.dumps({"swapInfo": {}})),
        swap("bsc", "2024-01-01", 0, "o3", json.dumps({"swapInfo": {"routePlans": 3}})),
        swap("bsc", "2024-01-01", 0, "o4", "{broken"),
    ]
    kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
    counts = sorted((r.orderId, r.plan_count) for r in routes.json_path_counts(kept).collect())
    assert counts == [("o1", 3), ("o2", None), ("o3", None), ("o4", None)]


def test_named_leg_counts_and_shapes(spark):
    rows = [
        swap("bsc", "2024-01-01", 0, "o1", _doc([{"dex": "A"}, {"DEX": "B"}, {"dex": None}, 4])),
        swap("bsc", "2024-01-01", 1, "o2", _doc([{"dex": "A"}])),
    ]
    kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
    (row,) = routes.named_leg_counts(kept).collect()
    assert (row.entries, row.named_legs, row.dropped) == (4, 2, 2)
    shapes = sorted((r.plans, r.legs, r.swaps) for r in routes.route_shapes(kept).collect())
    assert shapes == [(1, 1, 2)]


def test_strict_mode_fails_on_malformed_payloads_and_junk_weights(spark):
    good = _doc([{"dex": "A", "weight": 1}])
    for bad in ["{broken", _doc([{"dex": "A", "weight": "n/a"}])]:
        rows = [swap("bsc", "2024-01-01", 0, "o1", good), swap("bsc", "2024-01-01", 0, "o2", bad)]
        kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
        assert routes.route_legs(kept).count() >= 1
        with pytest.raises(Exception, match="malformed route payload|weight is not"):
            routes.route_legs(kept, strict=True).collect()
    rows = [swap("bsc", "2024-01-01", 0, "o1", good), swap("bsc", "2024-01-01", 0, "o2", None)]
    kept = filters.keep_swaps(swaps_frame(spark, rows), [], ["bsc"])
    assert routes.route_legs(kept, strict=True).count() == 1
