"""Plain-Python restatement of the route rules, used to check the Spark operators.

It walks each record with the standard ``json`` module, row by row, on small
inputs only.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse(text):
    """The parsed document, or None when the text is not one valid JSON document."""
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def valid(text) -> bool:
    if text is None:
        return False
    try:
        json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
        return True
    except (ValueError, RecursionError):
        return False


def plans(doc):
    if not isinstance(doc, dict):
        return None
    info = doc.get("swapInfo")
    if not isinstance(info, dict) or "routePlans" not in info:
        return None
    rp = info["routePlans"]
    if isinstance(rp, list):
        return rp
    if isinstance(rp, dict):
        return list(rp.values())
    return None


def entries(doc):
    """Object elements of every sub-router's dexes array."""
    out = []
    for plan in plans(doc) or []:
        if not isinstance(plan, dict) or not isinstance(plan.get("subRouters"), list):
            continue
        for router in plan["subRouters"]:
            if not isinstance(router, dict) or not isinstance(router.get("dexes"), list):
                continue
            out.extend(e for e in router["dexes"] if isinstance(e, dict))
    return out


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def weight(value):
    text = as_text(value)
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return r if -(2**31) <= r < 2**31 else None


def legs(records, excluded, enabled):
    """(chain, date, hour, orderId, dex_name, weight) for every leg of kept records."""
    out = []
    for r in records:
        if r["chain"] not in enabled or r["request"] is None:
            continue
        if excluded and (r["inputToken"] is None or r["outputToken"] is None
                         or r["inputToken"] in excluded or r["outputToken"] in excluded):
            continue
        doc = parse(r["request"])
        for e in entries(doc):
            name = e.get("dex")
            if name is None:
                continue
            out.append((r["chain"], r["date"], r["hour"], r["orderId"], as_text(name).replace('"', ""), weight(e.get("weight"))))
    return out


def share(part: int, whole: int) -> Decimal:
    return (Decimal(100) * part / whole).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def daily(leg_rows):
    groups = {}
    for chain, date, _hour, order, name, w in leg_rows:
        g = groups.setdefault((chain, date, name), [0, 0, set()])
        g[0] += 1
        g[1] += w or 0
        if order is not None:
            g[2].add(order)
    day_totals = {}
    for (chain, date, _), g in groups.items():
        day_totals[(chain, date)] = day_totals.get((chain, date), 0) + g[0]
    return {
        k: (g[0], g[1], len(g[2]), share(g[0], day_totals[(k[0], k[1])])) for k, g in groups.items()
    }


def chain_days(leg_rows):
    """(chain, date) -> (legs, distinct orders, distinct DEX names)."""
    groups = {}
    for chain, date, _hour, order, name, _w in leg_rows:
        g = groups.setdefault((chain, date), [0, set(), set()])
        g[0] += 1
        if order is not None:
            g[1].add(order)
        g[2].add(name)
    return {k: (g[0], len(g[1]), len(g[2])) for k, g in groups.items()}


def hourly_shares(leg_rows):
    """(chain, date, hour, name) -> (legs, hour total, share)."""
    counts, totals = {}, {}
    for chain, date, hour, _order, name, _w in leg_rows:
        counts[(chain, date, hour, name)] = counts.get((chain, date, hour, name), 0) + 1
        totals[(chain, date, hour)] = totals.get((chain, date, hour), 0) + 1
    return {k: (n, totals[k[:3]], share(n, totals[k[:3]])) for k, n in counts.items()}


def kept(records, excluded, enabled):
    """Records of enabled chains with a payload and allowed tokens."""
    out = []
    for r in records:
        if r["chain"] not in enabled or r["request"] is None:
            continue
        if excluded and (r["inputToken"] is None or r["outputToken"] is None
                         or r["inputToken"] in excluded or r["outputToken"] in excluded):
            continue
        out.append(r)
    return out


def _raw_plans(doc):
    """Plans with their document positions, or None when the path is absent or not a collection."""
    if not isinstance(doc, dict) or not isinstance(doc.get("swapInfo"), dict):
        return None
    rp = doc["swapInfo"].get("routePlans")
    if isinstance(rp, list):
        return list(enumerate(rp))
    if isinstance(rp, dict):
        return list(enumerate(rp.values()))
    return None


def plan_rows(records):
    """(chain, date, hour, orderId, plan_index, sub_router_count) per plan of kept records."""
    out = []
    for r in records:
        for i, plan in _raw_plans(parse(r["request"])) or []:
            subs = plan.get("subRouters") if isinstance(plan, dict) else None
            out.append((r["chain"], r["date"], r["hour"], r["orderId"], i, len(subs) if isinstance(subs, list) else None))
    return out


def router_rows(records):
    """(chain, date, hour, orderId, plan_index, router_index, dex_entry_count) per sub-router."""
    out = []
    for r in records:
        for i, plan in _raw_plans(parse(r["request"])) or []:
            subs = plan.get("subRouters") if isinstance(plan, dict) else None
            if not isinstance(subs, list):
                continue
            for j, router in enumerate(subs):
                dexes = router.get("dexes") if isinstance(router, dict) else None
                out.append((r["chain"], r["date"], r["hour"], r["orderId"], i, j,
                            len(dexes) if isinstance(dexes, list) else None))
    return out


def plan_counts(records):
    """(chain, date, hour, orderId, plan_count) per kept record."""
    out = []
    for r in records:
        plans = _raw_plans(parse(r["request"]))
        out.append((r["chain"], r["date"], r["hour"], r["orderId"], None if plans is None else len(plans)))
    return out


def weight_rows(records):
    """(chain, date, dex_name, weight_text, weight) per leg."""
    out = []
    for r in records:
        for e in entries(parse(r["request"])):
            if e.get("dex") is None:
                continue
            w = e.get("weight")
            out.append((r["chain"], r["date"], as_text(e["dex"]).replace('"', ""), as_text(w), weight(w)))
    return out


def validation(records, excluded):
    """(chain, date) -> (rows, null_request, excluded, malformed, no_legs, legs) over every record."""
    out = {}
    for r in records:
        g = out.setdefault((r["chain"], r["date"]), [0, 0, 0, 0, 0, 0])
        g[0] += 1
        if r["request"] is None:
            g[1] += 1
        elif r["inputToken"] is None or r["outputToken"] is None or r["inputToken"] in excluded or r["outputToken"] in excluded:
            g[2] += 1
        elif not valid(r["request"]):
            g[3] += 1
        else:
            n = sum(1 for e in entries(parse(r["request"])) if e.get("dex") is not None)
            g[4] += n == 0
            g[5] += n
    return {k: tuple(v) for k, v in out.items()}


def shapes(records):
    """(chain, plans, legs) -> swaps over kept records."""
    out = {}
    for r in records:
        doc = parse(r["request"])
        plans = _raw_plans(doc)
        legs = sum(1 for e in entries(doc) if e.get("dex") is not None)
        key = (r["chain"], None if plans is None else len(plans), legs)
        out[key] = out.get(key, 0) + 1
    return out


def named_entries(records):
    """(chain, date) -> (entries, named legs, dropped) for chain-days with any entry."""
    out = {}
    for r in records:
        es = entries(parse(r["request"]))
        if not es:
            continue
        g = out.setdefault((r["chain"], r["date"]), [0, 0])
        g[0] += len(es)
        g[1] += sum(1 for e in es if e.get("dex") is not None)
    return {k: (a, b, a - b) for k, (a, b) in out.items()}


def period_delta(leg_rows):
    """(chain, name) -> (legs, weight, distinct orders, first date)."""
    groups = {}
    for chain, date, _hour, order, name, w in leg_rows:
        g = groups.setdefault((chain, name), [0, 0, set(), date])
        g[0] += 1
        g[1] += w or 0
        if order is not None:
            g[2].add(order)
        g[3] = min(g[3], date)
    return {k: (g[0], g[1], len(g[2]), g[3]) for k, g in groups.items()}


def merged_totals(stored, delta):
    """Additive upsert of a period delta into stored totals, shares recomputed per chain."""
    out = {}
    for key, (n, w, u, first) in stored.items():
        out[key] = [n, w, u, first]
    for key, (n, w, u, first) in delta.items():
        if key in out:
            out[key][0] += n
            out[key][1] += w
            out[key][2] += u
        else:
            out[key] = [n, w, u, first]
    chain_totals = {}
    for (chain, _), v in out.items():
        chain_totals[chain] = chain_totals.get(chain, 0) + v[0]
    return {k: (v[0], v[1], v[2], share(v[0], chain_totals[k[0]]), v[3]) for k, v in out.items()}


def block_hour(text):
    """The block time truncated to the hour, for 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS[.fff]Z'; else None."""
    import datetime as dt
    import re

    if text is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        fmt = "%Y-%m-%d %H:%M:%S"
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z", text):
        text, fmt = text[:19], "%Y-%m-%dT%H:%M:%S"
    else:
        return None
    try:
        return dt.datetime.strptime(text, fmt).replace(minute=0, second=0)
    except ValueError:
        return None


def block_hour_rollup(records, excluded, enabled):
    """(chain, block hour, name) -> (legs, weight, distinct orders)."""
    groups = {}
    for r in kept(records, excluded, enabled):
        hour = block_hour(r["BlockTime"])
        for e in entries(parse(r["request"])):
            if e.get("dex") is None:
                continue
            g = groups.setdefault((r["chain"], hour, as_text(e["dex"]).replace('"', "")), [0, 0, set()])
            g[0] += 1
            g[1] += weight(e.get("weight")) or 0
            if r["orderId"] is not None:
                g[2].add(r["orderId"])
    return {k: (g[0], g[1], len(g[2])) for k, g in groups.items()}
