"""Texts whose sets of word shingles are similar, by a grouped prefix join.

All shingles have one order, the rare ones first. Two sets of a given
similarity share a shingle among their first few, so only those prefixes are
joined. Texts with the same set are one class, and classes with the same prefix
and size are one group; groups are joined and filtered by size and place, and
only the groups that remain are expanded and their members compared on full
sets.

Within large clusters most pairs would say nothing new. Therefore each shared
shingle first links its groups to one leader, and then only those pairs are
compared that the links found so far do not connect.

Most shingles of a corpus are in one text only. They are sorted out first, with
little said about each, and full sets are never stored: pairs are compared from
their texts, which are smaller.

The order comes from counts of hashed shingles in a table of fixed size. It is
the same for all texts, which is all that a correct result needs; shingles that
share a counter only make a prefix less rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.llm.components import connected_components
from routestats.llm.hashing import U64, mix, slabs
from routestats.llm.shingles import shingle_sets
from routestats.llm.tables import small_batches, stored
from routestats.operators.sizing import broadcast_if_bounded
from routestats.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COUNTER_BITS = 22
#: Parts of the table of counters that are summed on their own.
COUNTER_PARTS = 32
SLAB_BYTES = 512 << 10
#: About how many shingles of prefixes one task looks through for repeated ones.
PART_SHINGLES = 1 << 19
#: Texts to compare are picked while their table is read, by at most this many pairs; beyond that, by a shuffle.
PICKED_PAIRS = 4_000_000

_SET = "id long, row_key long, n_shingles long, set_id long, group_id long, prefix array<long>, n_indexed int"


def _counters(width: int):
    """How many texts of a task hold the shingles of each counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for slab in slabs(batches, 0, SLAB_BYTES):
            for shingles in shingle_sets(slab.column(0), width):
                np.add.at(counts, shingles >> U64(64 - COUNTER_BITS), np.uint32(1))
        parts = [pa.compress(part.tobytes(), codec="zstd", asbytes=True) for part in np.split(counts, COUNTER_PARTS)]
        yield pa.record_batch([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    return run


def _sum_counters(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = (1 << COUNTER_BITS) // COUNTER_PARTS
    total = np.zeros(n, np.uint64)
    for batch in parts:
        for part in batch.column("counts"):
            total += np.frombuffer(pa.decompress(part.as_buffer(), 4 * n, codec="zstd"), np.uint32)
    # Eight steps to each doubling are fine enough to tell rare from frequent.
    steps = np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([steps.tobytes()], pa.binary())], names=["part", "steps"])


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """A step on a logarithmic scale for each counter: 4 MB, whatever the size of the corpus."""
    steps = (texts.select("text").mapInArrow(_counters(width), "part int, counts binary").groupBy("part")
             .applyInArrow(_sum_counters, "part int, steps binary").orderBy("part").collect())
    return np.frombuffer(b"".join(row.steps for row in steps), np.uint8) if steps else np.zeros(1 << COUNTER_BITS, np.uint8)


def _hash_of(values: np.ndarray) -> int:
    return int(mix(np.array([mix(values ^ U64(0x6A09E667)).sum(dtype=U64) + U64(len(values))])).view(np.int64)[0])


def _prefixes(width: int, percent: int, rarity: np.ndarray):
    """Per text its set's size and hash, its group, and the prefix by which it is found.

    A set of n shingles shares at least ceil(n * percent / 100) with a similar one that is not larger, and more with one that is not smaller,
    so the first ``n_indexed`` shingles are enough on the side of the smaller set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 2, SLAB_BYTES):
            sizes, sets, groups, prefixes, indexed = [], [], [], [], []
            for shingles in shingle_sets(slab.column(2), width):
                n = len(shingles)
                probed = n + (-n * percent) // 100 + 1 if n else 0
                order = np.argsort(rarity[shingles >> U64(64 - COUNTER_BITS)], kind="stable")[:probed]
                prefix = shingles[order]
                sizes.append(n)
                sets.append(_hash_of(shingles))
                groups.append(_hash_of(np.append(prefix, U64(n))))
                prefixes.append(prefix.view(np.int64))
                indexed.append(n + (-2 * n * percent) // (100 + percent) + 1 if n else 0)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.record_batch([
                slab.column(0), slab.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(groups, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))), pa.array(indexed, pa.int32()),
            ], names=["id", "row_key", "n_shingles", "set_id", "group_id", "prefix", "n_indexed"])

    return run


def _dealt(parts: int):
    """The prefixes of each batch by part, a part being one share of all shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column("prefix")
            lengths = prefixes.value_lengths().to_numpy()
            shingles = prefixes.flatten().to_numpy()
            at = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            part = (shingles.view(U64) % U64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            offsets = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
            columns = (shingles, np.repeat(batch.column("group_id").to_numpy(), lengths), at.astype(np.int32))
            yield pa.record_batch([pa.array(np.arange(parts, dtype=np.int32)), *[pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]],
                                  names=["part", "shingles", "groups", "places"])

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """The shingles of a part that more than one group has, with each of their groups once."""
    shingles, groups, places = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("shingles", "groups", "places"))
    order = np.lexsort((groups, shingles))
    shingles, groups, places = shingles[order], groups[order], places[order]
    own = np.append(True, (shingles[1:] != shingles[:-1]) | (groups[1:] != groups[:-1]))[:len(order)]
    shingles, groups, places = shingles[own], groups[own], places[own]
    same = shingles[1:] == shingles[:-1]
    kept = (np.append(same, False) | np.append(False, same))[:len(shingles)]
    return pa.table([shingles[kept], groups[kept], places[kept]], names=["shingle", "group_id", "at"])


def _similar(width: int, percent: int):
    """The pairs (a, b) whose texts x and y have similar sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 2, SLAB_BYTES):
            # Pairs with the same second text mostly follow each other.
            b = slab.column(1).to_numpy()
            new = np.append(True, b[1:] != b[:-1])
            seconds = shingle_sets(slab.column(3).take(pa.array(np.flatnonzero(new))), width)
            kept = []
            for x, second in zip(shingle_sets(slab.column(2), width), np.cumsum(new) - 1):
                y = seconds[second]
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield slab.select(["a", "b"]).filter(pa.array(kept))

    return run


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar.

    Texts take less room than their sets, so they are what is brought together: one for each pair, and each second text once.
    """
    first, second = (classes.select(F.col("set_id").alias(side), F.col("row_key").alias(f"{side}_key"), F.col("n_shingles").alias(f"{side}_size"))
                     for side in ("a", "b"))
    pairs = stored(pairs.join(first, "a").join(second, "b").where(
        100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")).select("a", "b", "a_key", "b_key"), folder)
    x = texts.join(broadcast_if_bounded(pairs.select(F.col("a_key").alias("row_key"), "a", "b"), PICKED_PAIRS), "row_key")
    y = texts.join(broadcast_if_bounded(pairs.select(F.col("b_key").alias("row_key"), "b").distinct(), PICKED_PAIRS), "row_key")
    return (x.select("a", "b", F.col("text").alias("x")).join(y.select("b", F.col("text").alias("y")).dropDuplicates(["b"]), "b")
            .select("a", "b", "x", "y").mapInArrow(_similar(width, percent), "a long, b long"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id that it reaches over links.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all their
    shingles. Texts with A-Z folded and fewer than ``width`` words have one
    shingle, all their words. A NULL or wordless text has none and is its own
    component. Repeated rows are linked like other copies. A NULL id is never a
    smallest id, unless no document of the component has one. An empty table
    gives an empty one, and other columns play no part.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_work_dir(spark, "similar-texts")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string")).alias("row_key"),
                        F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_prefixes(width, percent, _rarity(texts, width)), _SET), f"{folder}/rows")
    classes = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("least"), F.min("row_key").alias("row_key"), F.first("group_id").alias("group_id"),
        F.first("n_shingles").alias("n_shingles")), f"{folder}/classes")

    # Groups by the shingles of their prefixes, where another group has the shingle too.
    # Most shingles have one group only, so sizes are added to those that are left.
    filled = rows.where("n_shingles > 0")
    parts = (filled.agg(F.sum("n_shingles")).head()[0] or 0) * (100 - percent) // 100 // PART_SHINGLES + 1
    repeated = (filled.select("group_id", "prefix").mapInArrow(_dealt(parts), "part int, shingles array<long>, groups array<long>, places array<int>")
                .groupBy("part").applyInArrow(_repeated, "shingle long, group_id long, at int"))
    sizes = filled.groupBy("group_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("n_indexed").alias("n_indexed"))
    keys = stored(repeated.join(sizes, "group_id"), f"{folder}/keys")

    # The group of a shingle that shares most of its prefix leads the others: copies differ from their original more than it does from them.
    shares = keys.groupBy("group_id").agg((F.count("*") / F.first("n_shingles")).alias("share"))
    leading = keys.join(shares, "group_id").groupBy("shingle").agg(F.max(F.struct("share", "group_id"))["group_id"].alias("leader"))
    members = classes.groupBy("group_id").agg(F.min("set_id").alias("first"))
    led = keys.join(leading, "shingle").where("group_id <> leader").select("group_id", "leader").distinct()
    stars = (led.join(members, "group_id").select("leader", F.col("first").alias("a"))
             .join(members.select(F.col("group_id").alias("leader"), F.col("first").alias("b")), "leader").select("a", "b")
             .unionByName(classes.join(members, "group_id").where("set_id <> first").select(F.col("set_id").alias("a"), F.col("first").alias("b"))))
    links = stored(_confirmed(stars.distinct(), classes, texts, width, percent, f"{folder}/stars"), f"{folder}/links")

    known = connected_components(links)
    placed = stored(classes.join(known.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .select("set_id", "group_id", F.coalesce("component", "set_id").alias("component")), f"{folder}/placed")
    # A group lies in one component, or its members are told apart.
    spread = placed.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = keys.join(spread, "group_id")
    small, large = (open_keys.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("group_id", "n_shingles", "n_indexed", "at", "low", "high")])
                    for side in ("s", "l"))
    shared = F.least(F.col("s_n_shingles") - F.col("s_at"), F.col("l_n_shingles") - F.col("l_at"))
    pairs = small.where("s_at < s_n_indexed").join(large, "shingle").where(
        ((F.col("s_n_shingles") < F.col("l_n_shingles")) | (F.col("s_n_shingles") == F.col("l_n_shingles")) & (F.col("s_group_id") < F.col("l_group_id")))
        & (100 * F.col("s_n_shingles") >= percent * F.col("l_n_shingles"))
        & ((100 + percent) * shared >= percent * (F.col("s_n_shingles") + F.col("l_n_shingles")))
        & ((F.col("s_low") != F.col("l_low")) | (F.col("s_high") != F.col("l_high")) | (F.col("s_low") != F.col("s_high")))
    ).select(F.col("s_group_id").alias("one"), F.col("l_group_id").alias("two")).distinct()
    pairs = pairs.unionByName(spread.where("low < high").select(F.col("group_id").alias("one"), F.col("group_id").alias("two")))
    first, second = (placed.select(F.col("group_id").alias(group), F.col("set_id").alias(name), F.col("component").alias(f"{name}_component"))
                     for group, name in (("one", "a"), ("two", "b")))
    left = pairs.join(first, "one").join(second, "two").where("a_component <> b_component and (one <> two or a < b)").select("a", "b")
    components = connected_components(links.unionByName(_confirmed(left, classes, texts, width, percent, f"{folder}/left")))

    named = classes.select("set_id", "least").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (rows.select("id", "n_shingles", "set_id").join(named.join(least, "component").select("set_id", "component_id"), "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
