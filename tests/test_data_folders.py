"""The jobs on real data folders, checked against a plain-Python walk and against SQL run on DuckDB."""

from __future__ import annotations

import collections
import decimal
import math
import os

import duckdb
import pytest

import bruteforce
from routestats.jobs import feeds, stored, swaps
from routestats.operators import routes
from routestats.sources.tables import SourceTables


def _records(folder):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/swaps.parquet')")
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    excluded = {r[0] for r in con.execute(f"SELECT token FROM read_parquet('{folder}/excluded_tokens.parquet')").fetchall()}
    enabled = {r[0] for r in con.execute(
        f"SELECT chain_id FROM read_parquet('{folder}/chain_config.parquet') WHERE enabled").fetchall()}
    return records, excluded, enabled


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_legs_and_daily_rollup_match_a_plain_walk(spark, data_dir):
    for folder in _folders(data_dir):
        records, excluded, enabled = _records(folder)
        expected_legs = bruteforce.legs(records, excluded, enabled)
        got_legs = [tuple(r) for r in swaps.route_legs(spark, folder).collect()]
        assert collections.Counter(got_legs) == collections.Counter(expected_legs), folder
        expected_daily = bruteforce.daily(expected_legs)
        got_daily = {
            (r.chain_id, r.date, r.dex_name): (r.usage_count, r.total_weight, r.unique_orders, r.percentage)
            for r in swaps.usage_daily(spark, folder).collect()
        }
        assert got_daily == expected_daily, folder


def test_malformed_payloads_match_a_plain_parser(spark, sf001):
    records, _, _ = _records(sf001)
    expected = sum(1 for r in records if r["request"] is not None and not bruteforce.valid(r["request"]))
    assert swaps.quarantine_malformed(spark, sf001).count() == expected


def test_grains_add_up(spark, sf001):
    hourly = swaps.usage_hourly(spark, sf001)
    daily = swaps.usage_daily(spark, sf001)
    period = swaps.usage_period(spark, sf001)

    def sums(df, keys):
        return {tuple(r[:len(keys)]): (r[-2], r[-1]) for r in
                df.groupBy(*keys).agg({"usage_count": "sum", "total_weight": "sum"}).select(
                    *keys, "sum(usage_count)", "sum(total_weight)").collect()}

    assert sums(hourly, ["chain_id", "date", "dex_name"]) == sums(daily, ["chain_id", "date", "dex_name"])
    assert sums(daily, ["chain_id", "dex_name"]) == sums(period, ["chain_id", "dex_name"])
    assert daily.where("unique_orders > usage_count").count() == 0
    daily_orders = {(r[0], r[1]): r[2] for r in daily.groupBy("chain_id", "dex_name").sum("unique_orders").collect()}
    for r in period.collect():
        assert r.unique_orders <= daily_orders[(r.chain_id, r.dex_name)]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return str(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


JOB_MODULES = (stored, swaps, feeds)
ORACLES = {
    name[:-4].lower(): (module, getattr(module, name))
    for module in JOB_MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_stored_views_match_sql(spark, sf001, name):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    module, sql = ORACLES[name]
    expected = _rows(con.execute(sql).fetchall())
    assert _rows(getattr(module, name)(spark, sf001).collect()) == expected


def test_day_summary_and_hourly_shares_match_a_plain_walk(spark, sf001):
    records, excluded, enabled = _records(sf001)
    legs = bruteforce.legs(records, excluded, enabled)
    got = {(r.chain_id, r.date): (r.legs, r.unique_orders, r.dexes) for r in swaps.chain_day_summary(spark, sf001).collect()}
    assert got == bruteforce.chain_days(legs)
    shares = {(r.chain_id, r.date, r.hour, r.dex_name): (r.usage_count, r.hour_total, r.percentage)
              for r in swaps.usage_hourly_share(spark, sf001).collect()}
    assert shares == bruteforce.hourly_shares(legs)


def test_records_processed_counts_rollup_rows(spark, sf001):
    got = {(r.chain_id, r.date): (r.hourly_rows, r.daily_rows) for r in swaps.records_processed(spark, sf001).collect()}
    hourly = swaps.usage_hourly(spark, sf001).groupBy("chain_id", "date").count().collect()
    daily = {(r.chain_id, r.date): r["count"] for r in swaps.usage_daily(spark, sf001).groupBy("chain_id", "date").count().collect()}
    assert got == {(r.chain_id, r.date): (r["count"], daily[(r.chain_id, r.date)]) for r in hourly}


def test_plans_routers_paths_and_weights_match_a_plain_walk(spark, data_dir):
    for folder in _folders(data_dir):
        records, excluded, enabled = _records(folder)
        kept_records = bruteforce.kept(records, excluded, enabled)
        kept = swaps.kept_swaps(SourceTables(spark, folder))
        cases = [
            (routes.explode_route_plans(kept), bruteforce.plan_rows(kept_records)),
            (routes.explode_sub_routers(kept), bruteforce.router_rows(kept_records)),
            (routes.json_path_counts(kept), bruteforce.plan_counts(kept_records)),
            (routes.leg_weights(kept), bruteforce.weight_rows(kept_records)),
        ]
        for df, expected in cases:
            got = collections.Counter(tuple(r) for r in df.collect())
            assert got == collections.Counter(expected), (folder, df.columns)


def test_validation_shapes_and_named_entries_match_a_plain_walk(spark, data_dir):
    for folder in _folders(data_dir):
        records, excluded, enabled = _records(folder)
        got = {(r.chain, r.date): (r.rows, r.null_request, r.excluded, r.malformed, r.no_legs, r.legs)
               for r in swaps.validate_swaps(spark, folder).collect()}
        assert got == bruteforce.validation(records, excluded), folder
        kept_records = bruteforce.kept(records, excluded, enabled)
        got = {(r.chain_id, r.plans, r.legs): r.swaps for r in swaps.route_shape_counts(spark, folder).collect()}
        assert got == bruteforce.shapes(kept_records), folder
        got = {(r.chain_id, r.date): (r.entries, r.named_legs, r.dropped) for r in swaps.filter_named_legs(spark, folder).collect()}
        assert got == bruteforce.named_entries(kept_records), folder


def test_approximate_distinct_orders_stay_close_to_exact(spark, sf001):
    for approx_job, exact_job, keys in [
        (swaps.approx_unique_orders_daily, swaps.usage_daily, ["chain_id", "date", "dex_name"]),
        (swaps.approx_unique_orders_period, swaps.usage_period, ["chain_id", "dex_name"]),
    ]:
        exact = {tuple(r[k] for k in keys): (r.usage_count, r.total_weight, r.unique_orders)
                 for r in exact_job(spark, sf001).collect()}
        approx = {tuple(r[k] for k in keys): (r.usage_count, r.total_weight, r.approx_orders)
                  for r in approx_job(spark, sf001).collect()}
        assert approx.keys() == exact.keys()
        close = 0
        for key, (n, w, estimate) in approx.items():
            assert (n, w) == exact[key][:2] and estimate >= 0
            truth = exact[key][2]
            close += abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth)
        assert close >= 0.95 * len(approx)


def test_merged_totals_match_a_plain_upsert(spark, sf001):
    from routestats.jobs import outputs

    records, excluded, enabled = _records(sf001)
    con = duckdb.connect()
    stored = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in con.execute(
        f"SELECT chain_id, dex_name, usage_count, total_weight, unique_orders, first_seen "
        f"FROM read_parquet('{sf001}/dex_usage_total.parquet')").fetchall()}
    expected = bruteforce.merged_totals(stored, bruteforce.period_delta(bruteforce.legs(records, excluded, enabled)))
    got = {(r.chain_id, r.dex_name): (r.usage_count, r.total_weight, r.unique_orders, r.percentage, r.first_seen)
           for r in outputs.merge_totals(spark, sf001).collect()}
    assert got == expected


def test_name_mapping_and_variants_match_a_plain_walk(spark, sf001):
    import unicodedata

    records, excluded, enabled = _records(sf001)
    kept_records = bruteforce.kept(records, excluded, enabled)
    raw = {bruteforce.as_text(e["dex"]) for r in kept_records for e in bruteforce.entries(bruteforce.parse(r["request"]))
           if e.get("dex") is not None}
    got = {r.raw_dex: r.dex_name for r in swaps.clean_dex_name(spark, sf001).collect()}
    assert got == {name: name.replace('"', "") for name in raw}
    legs = bruteforce.legs(records, excluded, enabled)
    by_chain = {}
    for chain, _d, _h, _o, name, _w in legs:
        by_chain.setdefault(chain, {}).setdefault(name, 0)
        by_chain[chain][name] += 1
    expected = set()
    for chain, names in by_chain.items():
        folded = {}
        for name in names:
            folded.setdefault(unicodedata.normalize("NFKC", name).lower().strip(), []).append(name)
        for key, group in folded.items():
            if len(group) >= 2:
                expected |= {(chain, key, name, names[name]) for name in group}
    got = {(r.chain_id, r.folded, r.dex_name, r.legs) for r in swaps.dex_name_variants(spark, sf001).collect()}
    assert got == expected and got


def test_record_checks_from_parsed_payloads_equal_the_full_check(spark, sf001):
    from routestats.operators import checks, filters

    t = SourceTables(spark, sf001)
    enabled = filters.enabled_chains(t.chain_config())
    day = filters.keep_chains(t.swaps(), enabled)
    docs = routes.parsed(filters.exclude_tokens(filters.has_request(day), t.excluded_tokens()))
    shared = checks.validate_parsed(day, docs, t.excluded_tokens())
    full = checks.validate_swaps(day, t.excluded_tokens())
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, full.collect()))


def test_block_hour_rollup_matches_a_plain_walk(spark, sf001):
    records, excluded, enabled = _records(sf001)
    got = {(r.chain_id, r.block_hour, r.dex_name): (r.usage_count, r.total_weight, r.unique_orders)
           for r in swaps.usage_block_hourly(spark, sf001).collect()}
    assert got == bruteforce.block_hour_rollup(records, excluded, enabled)
