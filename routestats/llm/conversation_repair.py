"""Repair of conversations whose turns are missing, repeated, cut off or in a wrong role.

Turns are put in order once for all conversations. A conversation is cut into
runs of bounded length, the cheapest edits of each run are searched from every
state to every state, and the runs' results are joined into the cheapest repair
of the whole. A very long conversation is thus spread over tasks, and no task
holds more of its texts than a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.llm.edit_lattice import BLANK, DUPLICATE, SOUND, SOUND_ENDS, START, STATES, TRUNCATED, apply_audit, cheapest_repair
from routestats.llm.tables import small_batches, stored
from routestats.operators.sizing import with_ordinal
from routestats.session import new_work_dir

RUN_TURNS = 500
WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = frozenset(["su", "ua", "au"])
ROLE_NAMES = {"u": "user", "a": "assistant"}

_WAYS = "ways array<struct<entry int, end int, cost long, audit string>>"
_RUN = "conversation struct<id long>, run long, begin long, roles string, illegal long, " + _WAYS
_REPAIR = "conversation struct<id long>, illegal long, cost long, audit string, parts array<struct<begin long, entry int, roles string, audit string>>"
_TURN_EDIT = "place long, before string, edit string, after string"


def _illegal(roles: str) -> int:
    return sum(pair not in LEGAL_PAIRS for pair in map("".join, zip(roles, roles[1:])))


@lru_cache(maxsize=2000)
def _ways(roles: str, faults: str, is_first: bool, is_last: bool) -> list[dict]:
    """The cheapest repair of a run for each state before and after it."""
    found = [(entry, end, cheapest_repair(roles, faults, entry, end))
             for entry in ([START] if is_first else STATES) for end in (SOUND_ENDS if is_last else STATES)]
    return [{"entry": entry, "end": end, "cost": way[0], "audit": way[1]} for entry, end, way in found if way]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        conversation, run, begin, roles, faults, is_first, is_last = batch.columns
        ways = [_ways(*turns) for turns in zip(roles.to_pylist(), faults.to_pylist(), is_first.to_pylist(), is_last.to_pylist())]
        illegal = pa.array([_illegal(r) for r in roles.to_pylist()], pa.int64())
        kind = pa.list_(pa.struct([("entry", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.record_batch([conversation, run, begin, roles, illegal, pa.array(ways, kind)],
                              names=["conversation", "run", "begin", "roles", "illegal", "ways"])


def _joined(runs: list[dict]) -> dict:
    """The cheapest repair of a conversation from those of its runs; of equally cheap ones that with the least audit."""
    best: dict[int, tuple[int, str, tuple]] = {START: (0, "", ())}
    for run in runs:
        reached: dict[int, tuple[int, str, tuple]] = {}
        for way in run["ways"]:
            if way["entry"] in best:
                cost, audit, parts = best[way["entry"]]
                found = (cost + way["cost"], audit + way["audit"], (parts, way))
                if way["end"] not in reached or found[:2] < reached[way["end"]][:2]:
                    reached[way["end"]] = found
        best = reached
    cost, audit, parts = min((best[end] for end in SOUND_ENDS if end in best), key=lambda way: way[:2])
    chosen = []
    while parts:
        parts, way = parts
        chosen.append(way)
    return {
        "illegal": sum(run["illegal"] for run in runs) + sum(_illegal(a["roles"][-1] + b["roles"][0]) for a, b in zip(runs, runs[1:])),
        "cost": cost, "audit": audit,
        "parts": [{"begin": run["begin"], "entry": way["entry"], "roles": run["roles"], "audit": way["audit"]}
                  for run, way in zip(runs, reversed(chosen))],
    }


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.struct([("begin", pa.int64()), ("entry", pa.int32()), ("roles", pa.string()), ("audit", pa.string())])
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("parts", pa.list_(part))])
    for batch in batches:
        repairs = pa.array([_joined(runs) for runs in batch.column(1).to_pylist()], kind)
        yield pa.record_batch([batch.column(0), *repairs.flatten()], names=["conversation", "illegal", "cost", "audit", "parts"])


def _turn_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.column(0).to_pylist():
            edits = apply_audit(part["audit"], part["entry"], part["roles"])
            before, edit, after = (pa.array(column, pa.string()) for column in zip(*edits))
            yield pa.record_batch([pa.array(range(part["begin"], part["begin"] + len(edits)), pa.int64()), before, edit, after],
                                  names=["place", "before", "edit", "after"])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their place in the order of all, the initial of their role and their first fault."""
    known = turns.select(F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = with_ordinal(known, [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")
    firsts = (rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("is_new")))
    initial, said = F.substring("role", 1, 1), F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(said == "", BLANK).when(F.col("is_new").isNull(), DUPLICATE)
             .when(~F.substring(said, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND))
    return rows.join(firsts, "place", "left").select(
        "conversation", "turn", "role", "text", "place", F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"), fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair of each conversation, and the turns that it leaves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    play no part. Turns are in order of ``turn``, those without one first, then of
    role and text. A NULL role or text counts as one space, and turns without a
    ``conv_id`` are one conversation. An empty table gives two empty ones.

    The first table has one row per conversation: ``conv_id``; ``gaps``, missing
    numbers between its turns; the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted by its first fault; ``illegal``, neighbours
    whose roles do not follow each other; ``cost`` and ``audit`` of the cheapest
    edits (see ``edit_lattice``). The second has the repaired turns: ``conv_id``,
    ``place`` and ``step``, which order them, ``role`` and ``text``.
    """
    small_batches(turns.sparkSession)
    folder = new_work_dir(turns.sparkSession, "conversations")
    rows = stored(_in_order(turns), f"{folder}/turns")
    faults = [F.count_if(F.col("fault") == letter).alias(name) for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    whole = rows.groupBy("conversation").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                             F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults)
    runs = (rows.groupBy("conversation", F.floor(F.col("place") / RUN_TURNS).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns")).join(whole, "conversation")
            .select("conversation", "run", F.col("turns")[0]["place"].alias("begin"), F.array_join("turns.initial", "").alias("roles"),
                    F.array_join("turns.fault", "").alias("faults"), (F.col("turns")[0]["place"] == F.col("first")).alias("is_first"),
                    (F.element_at("turns", -1)["place"] == F.col("last")).alias("is_last")).mapInArrow(_search, _RUN))
    repairs = stored(runs.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("run", "begin", "roles", "illegal", "ways"))).alias("runs"))
                     .mapInArrow(_join_runs, _REPAIR), f"{folder}/repairs")
    summary = whole.join(repairs, "conversation").select(
        F.col("conversation.id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def inserted(column: str):
        roles = F.filter(F.split(column, ""), lambda initial: initial != "")
        return F.transform(roles, lambda initial: F.struct(F.when(initial == "u", ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"]).alias("role"),
                                                           F.lit("").alias("text")))

    new_role = F.when(F.col("edit") == "Ru", ROLE_NAMES["u"]).when(F.col("edit") == "Ra", ROLE_NAMES["a"]).otherwise(F.col("role"))
    own = F.filter(F.array(F.when(F.col("edit") != "D", F.struct(new_role.alias("role"), "text"))), lambda turn: turn.isNotNull())
    edits = repairs.select(F.explode("parts").alias("part")).mapInArrow(_turn_edits, _TURN_EDIT)
    repaired = rows.join(edits, "place").select(
        F.col("conversation.id").alias("conv_id"), "place", F.posexplode(F.concat(inserted("before"), own, inserted("after"))).alias("step", "kept")
    ).select("conv_id", "place", "step", "kept.role", "kept.text")
    return summary, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest rows that come sorted by conversation, one at a time."""
    current, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.record_batch([pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4))):
            if current != (conv_id,):
                if current:
                    yield result()
                current, digest = (conv_id,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if current:
        yield result()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its repaired turns, written ``role:text`` with a line break between them.

    A digest is one pass over a conversation; its turns stream through and are not held.
    """
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "place", "step", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string"))
