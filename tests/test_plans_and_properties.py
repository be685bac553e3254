"""Physical plans (pruning, no Python in the hot path) and properties that hold for any legs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import swaps_frame
from routestats.jobs import swaps as swap_jobs
from routestats.operators import rollups
from routestats.sources.swaps import scan_date_range
from routestats.sources.tables import read_swap_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_rollup_prunes_columns_pushes_filters_and_stays_in_the_jvm(spark, sf0001):
    plan = _plan(swap_jobs.usage_daily(spark, sf0001))
    assert "PushedFilters: [In(chain" in plan
    assert "IsNotNull(request)" in plan
    assert "BlockTime" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Generate") == 3
    assert "Join" not in plan


def test_date_range_prunes_day_folders(spark, tmp_path, golden_rows):
    path = str(tmp_path / "swaps")
    swaps_frame(spark, golden_rows).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(path)
    df = scan_date_range(read_swap_records(spark, path), "2024-01-02 00:00:00", "2024-01-02 00:00:00")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.count() == 2


legs_strategy = st.lists(
    st.tuples(
        st.sampled_from(["bsc", "eth"]), st.integers(0, 2), st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from(["o1", "o2", "o3", ""])),
        st.sampled_from(["Uni", "uni", "Cake", "Uni "]), st.one_of(st.none(), st.integers(-5, 100)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(legs_strategy)
def test_grains_are_consistent_for_any_legs(spark, rows):
    base = dt.date(2024, 1, 1)
    legs = spark.createDataFrame(
        [(c, base + dt.timedelta(days=d), h, o, n, w) for c, d, h, o, n, w in rows],
        "chain_id string, date date, hour int, orderId string, dex_name string, weight int",
    )
    hourly = rollups.usage_hourly(legs).groupBy("chain_id", "date", "dex_name").agg(
        {"usage_count": "sum", "total_weight": "sum"}).collect()
    daily = {(r.chain_id, r.date, r.dex_name): r for r in rollups.usage_daily(legs).collect()}
    for r in hourly:
        d = daily[(r.chain_id, r.date, r.dex_name)]
        assert (r["sum(usage_count)"], r["sum(total_weight)"]) == (d.usage_count, d.total_weight)
        assert d.unique_orders <= d.usage_count
    period = {(r.chain_id, r.dex_name): r for r in rollups.usage_period(legs).collect()}
    totals = {(r.chain_id, r.dex_name): r for r in rollups.cumulative_from_daily(rollups.usage_daily(legs)).collect()}
    for key, p in period.items():
        assert p.usage_count == totals[key].usage_count
        assert p.unique_orders <= totals[key].unique_orders
    assert len(daily) == len({(c, d, n) for c, d, _, _, n, _ in rows})


def test_reading_selected_chain_folders(spark, tmp_path, golden_rows):
    from routestats.sources.swaps import read_chain_folders

    path = str(tmp_path / "swaps")
    swaps_frame(spark, golden_rows).drop("source_file").write.partitionBy("chain", "date", "hour").parquet(path)
    bsc = read_chain_folders(spark, path, ["bsc", "sol"], "2024-01-02 00:00:00", "2024-01-02 00:00:00")
    assert {(r.chain, r.date) for r in bsc.collect()} == {("bsc", dt.date(2024, 1, 2))}
    assert bsc.count() == 2
    assert read_chain_folders(spark, path, ["sol"]).count() == 0
    assert read_chain_folders(spark, path, ["bsc", "eth"]).count() == len(golden_rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=200))
def test_two_decimal_shares_are_exact_for_any_counts(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from routestats.functions.share import round_percentage

    pairs = [(min(n, t), t) for n, t in pairs]
    df = spark.createDataFrame(pairs, "n long, t long")
    got = [r.p for r in df.select(round_percentage("n", "t").alias("p")).collect()]
    expected = [(Decimal(100) * n / t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, t in pairs]
    assert got == expected
