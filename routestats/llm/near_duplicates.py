"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Texts with the same shingle set form one class, and only classes are compared.
Two small collections of hashed MinHash rows stand in for many tables: a table
key pairs one entry of the first collection with one of the second, so 20 + 20
entries serve 400 tables. Entries that no other class has are dropped before
pairs are formed, which leaves unrelated texts without a single key.

Classes that share a key, directly or through others, form a candidate
cluster. Every pair of a cluster is compared on its full sets, block by block,
so nothing is capped and a large cluster is spread over many tasks. At a
similarity of 0.75 two texts share no key with a probability of 4 in 100,000,
and still meet where a third text connects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routestats.llm.components import connected_components
from routestats.llm.hashing import U64, mix, release_memory, slabs, stream
from routestats.llm.shingles import shingle_sets
from routestats.llm.tables import small_batches
from routestats.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
ENTRIES = 20
ROWS_PER_ENTRY = 3
SLAB_BYTES = 512 << 10
BLOCK_CLASSES = 1000
BLOCK_SHINGLES = 1_000_000


def _entries(sets: list[np.ndarray]) -> np.ndarray:
    """Both collections of MinHash entries of non-empty sets, one row per set."""
    hashes = np.concatenate(sets)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    flips, factors = stream(2 * ENTRIES * ROWS_PER_ENTRY, seed=2), stream(2 * ENTRIES * ROWS_PER_ENTRY, seed=3) | U64(1)
    out = np.empty((len(sets), 2 * ENTRIES), U64)
    for entry in range(2 * ENTRIES):
        value = np.full(len(sets), entry + 1, U64)
        for row in range(entry * ROWS_PER_ENTRY, (entry + 1) * ROWS_PER_ENTRY):
            value = mix(value + np.minimum.reduceat((hashes ^ flips[row]) * factors[row], begins))
        out[:, entry] = value
    return out


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ U64(0xA5A5A5A5)).sum(dtype=U64) + U64(len(shingles))])).view(np.int64)[0])


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 2, SLAB_BYTES):
            sets = shingle_sets(slab.column(2), width)
            full = np.array([len(s) > 0 for s in sets])
            entries = pa.nulls(len(sets), pa.list_(pa.int64()))
            if full.any():
                values = _entries([s for s in sets if len(s)]).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(full)]) * values.shape[1]
                entries = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.ravel()))
            yield pa.record_batch([
                slab.column(0), slab.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.int64()), entries,
            ], names=["id", "row_key", "n_shingles", "set_id", "entries"])

    return run


def _linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all sets linked at ``percent``: every pair is compared, a forest is returned."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.cumsum([0] + [len(s) for s in sets])
    ids = np.concatenate([ids[begins[i]:begins[i + 1]] for i in order])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets))
    marked = np.zeros(ids.max() + 1, bool)
    for i in range(len(sets) - 1):
        # Sets are in order of size; beyond the last candidate they are too large to reach the similarity.
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        if last <= i + 1:
            continue
        own = ids[begins[i]:begins[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids[begins[i + 1]:begins[last]]], begins[i + 1:last] - begins[i + 1], dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:last] - common)) + i + 1
        groups, at = np.unique(group[near], return_index=True)
        for other, j in zip(groups, near[at]):
            if other != group[i]:
                yield int(order[i]), int(order[j])
        group[np.isin(group, groups)] = group[i]


def _link_block(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        texts = table.column("text").combine_chunks()
        texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).take(pa.array(first))
        pairs = list(_linked(shingle_sets(texts, width), percent)) if len(ids) > 1 else []
        release_memory()
        return pa.table({"a": pa.array([int(ids[i]) for i, _ in pairs], pa.int64()),
                         "b": pa.array([int(ids[j]) for _, j in pairs], pa.int64())})

    return run


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """(node, component) of classes that share a table key with another class."""
    entries = classes.select("set_id", F.posexplode("entries").alias("at", "entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    kept = (entries.join(shared, "entry", "left_semi").groupBy("set_id")
            .agg(F.collect_list(F.when(F.col("at") < ENTRIES, F.col("entry"))).alias("left"),
                 F.collect_list(F.when(F.col("at") >= ENTRIES, F.col("entry"))).alias("right")))
    keys = (kept.select("set_id", "right", F.explode("left").alias("one")).select("set_id", "one", F.explode("right").alias("two"))
            .select("set_id", F.xxhash64("one", "two").alias("table_key")))
    leaders = keys.groupBy("table_key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("top")).where("leader < top")
    # A class is linked to the least of its leaders only, and that one to the others, so a large cluster has few links for each class.
    led = keys.join(leaders, "table_key").groupBy("set_id").agg(F.min("leader").alias("b"), F.collect_set("leader").alias("leaders"))
    return connected_components(led.select(F.explode(F.array_append("leaders", F.col("set_id"))).alias("a"), "b"))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id``, ``kept`` and ``row_key``, a hash of its id and text.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    their shingles. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that has it; of several with that id, the one
    with the least ``row_key``. A NULL or wordless text has no shingles and no
    link, so it is its own component. Rows that repeat both id and text are one
    document and marked alike. A NULL id is never a component's smallest id; a
    component of such rows alone has a NULL ``component_id``. Other columns of
    ``docs`` play no part.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_work_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), _row_key(id_col, text_col).alias("row_key"),
                       F.col(text_col).cast("string").alias("text"))
    rows.mapInArrow(_signatures(width), "id long, row_key long, n_shingles long, set_id long, entries array<long>") \
        .write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    # Documents in the order in which they are kept, those without an id last.
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")
    classes = (signatures.where("n_shingles > 0").groupBy("set_id")
               .agg(F.min(order).alias("least"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
                    F.first("entries").alias("entries")))

    # A cluster is cut into blocks of bounded size, and each two blocks meet in one task.
    clusters = _candidate_clusters(classes).join(
        classes.select(F.col("set_id").alias("node"), "row_key", "n_shingles"), "node")
    blocks = clusters.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    members = (clusters.join(blocks, "component")
               .withColumn("block", F.pmod(F.hash("node"), "n_blocks"))
               .withColumn("other", F.explode(F.expr(
                   "filter(sequence(0, n_blocks - 1), x -> x != block or n_blocks = 1)")))
               .select("row_key", F.col("node").alias("set_id"), "component",
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (rows.select("row_key", "text").join(members, "row_key").groupBy("component", "low", "high")
             .applyInArrow(_link_block(width, percent), "a long, b long"))
    linked = connected_components(links)

    named = classes.select(F.col("set_id").alias("node"), "least").join(linked, "node")
    least = named.groupBy("component").agg(F.min("least").alias("first"))
    groups = named.join(least, "component").select(F.col("node").alias("set_id"), "first")
    alone = classes.join(linked, classes.set_id == linked.node, "left_anti").select("set_id", F.col("least").alias("first"))
    own = F.when(F.col("n_shingles") == 0, order).otherwise(F.col("first"))
    return (signatures.select("id", "n_shingles", "set_id", "row_key").join(groups.unionByName(alone), "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", own["id"].alias("component_id"),
                    (F.col("row_key") == own["row_key"]).alias("kept"), "row_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, one with the smallest id.

    Rows that repeat both an id and its text are one document, of which one row stays.
    """
    kept = near_duplicates(docs, id_col, text_col, **options).where("kept").select("row_key")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), _row_key(id_col, text_col).alias("row_key"))
    # Repeated rows are dropped before the join, so that many of them do not meet in one task.
    return rows.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select("row.*")
