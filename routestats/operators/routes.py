"""Flattening route documents: plans, sub-routers, DEX entries and legs.

Input is a frame of kept swap records (see ``filters.keep_swaps``). The JSON
payload is parsed once per record into a VARIANT; the three nested collections
are unnested with generators, so a record becomes one row per leg without any
join or shuffle. Per-record figures (plan count, number of legs) are computed
with higher-order functions on the parsed value, again without unnesting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routestats.functions import json_route as J

SWAP_KEYS = ("chain_id", "date", "hour", "orderId")


def _size(arr: Column) -> Column:
    """Array length, NULL for a NULL array whatever the session's size-of-null setting."""
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def _keys(extra: Sequence[str] = ()) -> list[Column]:
    return [F.col("chain").alias("chain_id"), "date", "hour", "orderId", *extra]


def _key_names(extra: Sequence[str] = ()) -> list[str]:
    return [*SWAP_KEYS, *extra]


def parsed(kept: DataFrame, extra: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Kept records with the payload parsed: swap keys, ``extra`` columns and ``doc``.

    Malformed payloads give a NULL ``doc`` (no legs), or fail the query with ``strict``.
    """
    return kept.select(*_keys(extra), J.parse_document("request", strict).alias("doc"))


def _count_entries(doc: Column, counts: Callable[[Column], Column]) -> Column:
    """Number of DEX entries of a parsed document for which ``counts(entry)`` holds (0 when none)."""

    def per_router(router: Column) -> Column:
        return F.aggregate(J.dex_entries(router), F.lit(0), lambda acc, e: acc + F.when(counts(e), 1).otherwise(0))

    def per_plan(plan: Column) -> Column:
        return F.aggregate(J.sub_routers(plan), F.lit(0), lambda acc, r: acc + F.coalesce(per_router(r), F.lit(0)))

    total = F.aggregate(J.route_plans(doc), F.lit(0), lambda acc, p: acc + F.coalesce(per_plan(p), F.lit(0)))
    return F.coalesce(total, F.lit(0)).cast("int")


def leg_count(doc: Column) -> Column:
    """Number of legs a parsed document yields (0 when none)."""
    return _count_entries(doc, lambda e: J.raw_dex(e).isNotNull())


def entry_count(doc: Column) -> Column:
    """Number of object entries among the document's DEX entries, named or not."""
    return _count_entries(doc, J.is_object)


LEG_ARRAY = "array<struct<plan_index:int,router_index:int,dex_name:string,weight:int>>"


def leg_array(doc: Column, text: Column | str) -> Column:
    """All legs of a parsed document as one array (``LEG_ARRAY``), in order of their position; NULL for a NULL document.

    With its legs in one value a record stays one row, so record counts and
    rollups can come from a single pass over the payloads.
    """
    def of_router(plan_index: Column, router: Column, router_index: Column) -> Column:
        named = F.filter(J.dex_entries(router), lambda e: J.is_object(e) & J.raw_dex(e).isNotNull())
        return F.transform(named, lambda e: F.struct(
            plan_index.cast("int").alias("plan_index"), router_index.cast("int").alias("router_index"),
            J.clean_dex_name(J.raw_dex(e)).alias("dex_name"), J.weight_to_int(J.raw_weight(e)).alias("weight")))

    def joined(parts: Column) -> Column:
        return F.flatten(F.filter(parts, lambda part: part.isNotNull()))

    plans = F.transform(J.indexed_route_plans(doc, text), lambda p: joined(
        F.transform(J.sub_routers(p["plan"]), lambda router, i: of_router(p["plan_index"], router, i))))
    return F.when(doc.isNotNull(), F.coalesce(joined(plans), F.array().cast(LEG_ARRAY)))


def explode_route_plans(kept: DataFrame) -> DataFrame:
    """One row per route plan, with its 0-based position and number of sub-routers."""
    with_doc = kept.select(*_keys(), "request", J.parse_document("request").alias("doc"))
    plans = with_doc.select(*_key_names(), F.inline(J.indexed_route_plans(F.col("doc"), F.col("request"))))
    return plans.select(
        *_key_names(),
        F.col("plan_index").cast("int").alias("plan_index"),
        _size(J.sub_routers(F.col("plan"))).alias("sub_router_count"),
    )


def explode_sub_routers(kept: DataFrame) -> DataFrame:
    """One row per sub-router of each plan, with its position and number of DEX entries."""
    with_doc = kept.select(*_keys(), "request", J.parse_document("request").alias("doc"))
    plans = with_doc.select(*_key_names(), F.inline(J.indexed_route_plans(F.col("doc"), F.col("request"))))
    routers = plans.select(
        *_key_names(),
        F.col("plan_index").cast("int").alias("plan_index"),
        F.posexplode(J.sub_routers(F.col("plan"))).alias("router_index", "router"),
    )
    return routers.select(
        *_key_names(),
        "plan_index",
        F.col("router_index").cast("int").alias("router_index"),
        _size(J.dex_entries(F.col("router"))).alias("dex_entry_count"),
    )


def dex_entries(kept: DataFrame, extra: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """One row per object element of every sub-router's ``dexes`` array, as VARIANT ``entry``."""
    return entries_of_docs(parsed(kept, extra, strict), extra)


def entries_of_docs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """DEX entries (object elements) of already parsed records (see ``parsed``)."""
    names = _key_names(extra)
    plans = docs.select(*names, F.explode(J.route_plans(F.col("doc"))).alias("plan"))
    routers = plans.select(*names, F.explode(J.sub_routers(F.col("plan"))).alias("router"))
    entries = routers.select(*names, F.explode(J.dex_entries(F.col("router"))).alias("entry"))
    return entries.where(J.is_object(F.col("entry")))


def raw_legs(kept: DataFrame, extra: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Named entries with their raw ``dex`` and ``weight`` text, before cleaning."""
    return _named(dex_entries(kept, extra, strict), extra)


def _named(entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return entries.select(
        *_key_names(extra),
        J.raw_dex(F.col("entry")).alias("raw_dex"),
        J.raw_weight(F.col("entry")).alias("weight_text"),
    ).where(F.col("raw_dex").isNotNull())


def route_legs(kept: DataFrame, extra: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """One row per leg: ``chain_id, date, hour, orderId, dex_name, weight`` (+ ``extra``).

    A leg is an object among a sub-router's DEX entries with a non-NULL ``dex``.
    Repeated records each give their legs; nothing is deduplicated. By default
    malformed payloads give no legs and junk weights are NULL; ``strict`` makes
    either fail the query.
    """
    return _cleaned(raw_legs(kept, extra, strict), extra, strict)


def legs_of_docs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Legs of already parsed records, so one parse can serve legs and record checks."""
    return _cleaned(_named(entries_of_docs(docs, extra), extra), extra)


def _cleaned(raw: DataFrame, extra: Sequence[str] = (), strict: bool = False) -> DataFrame:
    return raw.select(
        *SWAP_KEYS,
        J.clean_dex_name(F.col("raw_dex")).alias("dex_name"),
        J.weight_to_int(F.col("weight_text"), strict).alias("weight"),
        *extra,
    )


def leg_weights(kept: DataFrame) -> DataFrame:
    """Each leg's raw weight text next to the whole number the rollups use."""
    return raw_legs(kept).select(
        "chain_id",
        "date",
        J.clean_dex_name(F.col("raw_dex")).alias("dex_name"),
        "weight_text",
        J.weight_to_int(F.col("weight_text")).alias("weight"),
    )


def dex_name_mapping(kept: DataFrame) -> DataFrame:
    """Every distinct raw DEX value next to its cleaned grouping name."""
    raw = raw_legs(kept).select("raw_dex").distinct()
    return raw.select("raw_dex", J.clean_dex_name(F.col("raw_dex")).alias("dex_name"))


def json_path_counts(kept: DataFrame) -> DataFrame:
    """Per record: how many plans its route path holds, NULL when absent or not a collection."""
    docs = parsed(kept)
    return docs.select(*SWAP_KEYS, J.plan_count(F.col("doc")).alias("plan_count"))


def named_leg_counts(kept: DataFrame) -> DataFrame:
    """Per chain and date: DEX entries, how many name a leg, and how many are dropped."""
    docs = parsed(kept)
    per_swap = docs.select(
        "chain_id", "date", entry_count(F.col("doc")).alias("entries"), leg_count(F.col("doc")).alias("named_legs")
    )
    out = per_swap.groupBy("chain_id", "date").agg(
        F.sum("entries").cast("long").alias("entries"), F.sum("named_legs").cast("long").alias("named_legs")
    )
    return out.where(F.col("entries") > 0).select(
        "chain_id", "date", "entries", "named_legs", (F.col("entries") - F.col("named_legs")).alias("dropped")
    )


def route_shapes(kept: DataFrame) -> DataFrame:
    """Swaps per chain by number of plans (NULL when the path is absent) and number of legs."""
    docs = parsed(kept)
    per_swap = docs.select(
        "chain_id", J.plan_count(F.col("doc")).alias("plans"), leg_count(F.col("doc")).alias("legs")
    )
    return per_swap.groupBy("chain_id", "plans", "legs").agg(F.count(F.lit(1)).alias("swaps"))
