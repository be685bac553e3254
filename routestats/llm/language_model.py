"""Scoring of documents by a language model and by word frequencies, both counted over the whole training corpus.

The model has too many entries to send to every task, so tasks ask for what
they need. Documents are dealt into blocks of bounded size. Each block lists the
distinct words and byte strings in it with their counts. The lists are split by
key into ranges; the task that has a range knows every count in it and answers
each block. A block then scores its documents from the answers alone. All
exchanged data are sorted arrays, a few for each block and range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from routestats.llm.context_model import ORDER, SHARED_ORDER, ContextModel, ending, summed
from routestats.llm.hashing import (
    FOLD, FOLDED_BYTE_VALUES, U64, WHITE_SPACE, Lookup, RangeHash, mix, separator_table, slabs, text_buffer, word_bounds,
)
from routestats.llm.tables import as_rows, stored
from routestats.session import new_work_dir

BLOCK_BYTES = 32 << 20
SLAB_BYTES = 2 << 20
BLOCKS_PER_RANGE = 4
_SEPARATORS = separator_table(WHITE_SPACE)
_LIST_COLUMNS = "block long, is_word boolean, range int, n_keys long, keys binary, counts binary"
_END = 10


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of a task: consecutive documents of bounded total size."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for slab in slabs(batches, 1, SLAB_BYTES):
        size += len(text_buffer(slab.column(1))[0])
        yield pa.record_batch([*slab.columns, pa.array(np.full(len(slab), block))], names=["row", "text", "train", "block"])
        if size >= BLOCK_BYTES:
            block, size = block + 1, 0


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and the offsets of each text's words."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    return RangeHash(data, FOLDED_BYTE_VALUES)(starts, ends), first


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text with the bytes before it as one number, and the offsets of each text's bytes.

    A text is its folded words with one space between them and an end mark. End marks also stand before it.
    """
    before, after, joint = (pa.scalar(x, pa.large_string()) for x in ("\n" * ORDER, "\n", ""))
    padded = pc.binary_join_element_wise(before, pc.fill_null(texts.cast(pa.large_string()), ""), after, joint)
    data, offsets = text_buffer(padded)
    inside = ~_SEPARATORS[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    folded = np.where(inside, FOLD[data], 32).astype(np.uint8)
    for k in range(ORDER):
        keep[offsets[:-1] + k] = True
        folded[offsets[:-1] + k] = _END
    # The mark after the last word ends the text; a text without words is the mark alone.
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    wordless = np.flatnonzero(np.diff(kept) == ORDER)
    keep[offsets[wordless + 1] - 1] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = folded[keep]
    data[kept[1:] - 1] = _END
    strings = np.zeros(len(data), U64)
    for k in range(ORDER + 1):
        strings[k:] |= data[:len(data) - k].astype(U64) << U64(8 * k)
    own = np.ones(len(data), bool)
    for k in range(ORDER):
        own[kept[:-1] + k] = False
    return strings[own], kept - ORDER * np.arange(len(kept))


def _counted(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each stands in a training document."""
    learnt, counts = np.unique(keys[train], return_counts=True)
    others = np.unique(keys[~train])
    return np.concatenate([learnt, others]), np.concatenate([counts, np.zeros(len(others), np.int64)])


def _packed(values: np.ndarray) -> bytes:
    """An array compressed for shuffles and storage. Its first, second and further bytes lie together, where they are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _lists(n_ranges: int):
    """Each block's distinct words and byte strings, and how often training documents of the block have them."""
    def split(block: int, is_word: bool, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        # All strings whose contexts end alike are in one range.
        place = keys if is_word else mix(ending(keys >> U64(8), SHARED_ORDER + 1))
        ranges = (place % U64(n_ranges)).astype(np.int32)
        order = np.argsort(ranges, kind="stable")
        bounds = np.searchsorted(ranges[order], np.arange(n_ranges + 1))
        own = [(r, order[a:b]) for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        yield pa.record_batch([
            pa.array([block] * len(own), pa.int64()), pa.array([is_word] * len(own), pa.bool_()), pa.array([r for r, _ in own], pa.int32()),
            pa.array([len(at) for _, at in own], pa.int64()),
            pa.array([_packed(keys[at]) for _, at in own], pa.binary()), pa.array([_packed(counts[at]) for _, at in own], pa.binary()),
        ], names=["block", "is_word", "range", "n_keys", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}
        block = None

        def flush() -> Iterator[pa.RecordBatch]:
            for is_word, parts in held.items():
                if parts:
                    yield from split(block, is_word, *summed(*(np.concatenate(x) for x in zip(*parts))))
                parts.clear()

        for slab in slabs(batches, 1, SLAB_BYTES):
            blocks = slab.column(3).to_numpy()
            for own in np.unique(blocks):
                if own != block:
                    yield from flush()
                    block = int(own)
                part = slab.filter(pa.array(blocks == own))
                train = part.column(2).to_numpy(zero_copy_only=False)
                for is_word, (keys, offsets) in ((True, _words(part.column(1))), (False, _strings(part.column(1)))):
                    held[is_word].append(_counted(keys, np.repeat(train, np.diff(offsets))))
        yield from flush()

    return run


def _arrays(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> list[np.ndarray]:
    """The arrays of a packed column, each of ``n_keys`` values."""
    width, out = np.dtype(kind).itemsize, []
    for n, value in zip(table.column("n_keys").to_pylist(), table.column(name)):
        planes = np.frombuffer(pa.decompress(value.as_buffer(), n * width, codec="zstd"), np.uint8)
        out.append(np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel())
    return out


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            keys, counts = summed(*(np.concatenate(_arrays(batch, name, kind)) for name, kind in (("keys", U64), ("counts", np.int64))))
            keys, counts = summed(ending(keys, SHARED_ORDER + 1), counts)
            yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(counts)], names=["string", "n"])


def _answers(shared: tuple[np.ndarray, np.ndarray]):
    """For one range: the training count of every listed word, or the log probability of every listed string's last byte.

    A last row, without a block, has the number of words and of distinct words.
    """
    def run(table: pa.Table) -> pa.Table:
        is_word = table.column("is_word")[0].as_py()
        asked = _arrays(table, "keys", U64)
        keys, counts = summed(np.concatenate(asked), np.concatenate(_arrays(table, "counts", np.int64)))
        values = counts.astype(np.float64) if is_word else ContextModel(keys, counts, shared).log10_probability(keys)
        kind = np.float64 if is_word else np.float32
        replies = [_packed(values[np.searchsorted(keys, own)].astype(kind)) for own in asked]
        totals = [int(counts.sum()), int((counts > 0).sum())] if is_word else [0, 0]
        return pa.table({
            "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()), "is_word": pa.array([is_word] * (len(asked) + 1)),
            "n_keys": pa.array([*table.column("n_keys").to_pylist(), None], pa.int64()),
            "keys": pa.array([*table.column("keys").to_pylist(), None], pa.binary()), "answers": pa.array([*replies, None], pa.binary()),
            "n_words": pa.array([0] * len(asked) + totals[:1], pa.int64()), "n_distinct": pa.array([0] * len(asked) + totals[1:], pa.int64()),
        })

    return run


def _scores(n_ends: int, n_tokens: int, n_distinct: int, schema: StructType):
    """Score the documents of one block from its answers."""
    divisor = np.log10(n_tokens + n_distinct + 1)

    def lookup(answers: pa.Table, is_word: bool) -> Lookup:
        own, kind = answers.filter(pc.equal(answers.column("is_word"), is_word)), np.float64 if is_word else np.float32
        keys, places = np.unique(np.concatenate([np.zeros(0, U64), *_arrays(own, "keys", U64)]), return_index=True)
        return Lookup(keys, np.concatenate([np.zeros(0, kind), *_arrays(own, "answers", kind)])[places])

    def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=float)])[offsets])

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        word_counts, string_scores = lookup(answers, True), lookup(answers, False)
        out = []
        for slab in slabs(docs.select(["row", "text", "train"]).combine_chunks().to_batches(), 1, SLAB_BYTES):
            words, first = _words(slab.column(1))
            counts = word_counts(words)
            strings, begins = _strings(slab.column(1))
            tokens = np.diff(first) + 1
            base = per_text(np.log10(counts + 1), first) + np.log10(n_ends + 1) - tokens * divisor
            out.append(pa.record_batch([
                slab.column(0), pa.array(tokens), pa.array(per_text(counts > 0, first).astype(np.int64) + int(n_ends > 0)),
                pa.array(np.full(len(slab), n_tokens)), pa.array(base),
                pa.array(per_text(string_scores(strings), begins)),
            ], names=schema.names))
        return pa.Table.from_batches(out)

    return run


def score_documents(docs: DataFrame, train: Column, text_col: str = "text") -> DataFrame:
    """Per document: ``row`` (its other columns), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The rows where ``train`` holds are learnt from, and all rows are scored.
    ``score`` is the log10 probability of the document's words, one space between
    them and an end mark, under a model of byte contexts. ``base_score`` is that
    of its words and an end token by smoothed word frequencies. Words are split
    at white space, with A-Z folded to a-z. ``n_known`` counts tokens that
    training documents have, ``train_tokens`` all training tokens. A NULL or
    empty text is the end token alone. Repeated rows count each, and a NULL in
    ``train`` means no.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    rows = as_rows(docs, text_col, train=F.coalesce(train, F.lit(False)))
    block_schema = StructType([*rows.schema.fields, StructField("block", LongType())])
    rows.mapInArrow(_in_blocks, block_schema).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema(block_schema).parquet(f"{folder}/texts")

    sizes = texts.agg(F.countDistinct("block").alias("blocks"), F.count_if("train").alias("ends")).head()
    lists = stored(texts.mapInArrow(_lists(max(8, sizes["blocks"] // BLOCKS_PER_RANGE)), _LIST_COLUMNS), f"{folder}/lists")
    shared = (lists.where("not is_word").select("n_keys", "keys", "counts").mapInArrow(_shared_counts, "string long, n long")
              .groupBy("string").agg(F.sum("n").alias("n")).where("n > 0").toPandas().sort_values("string"))
    answers = stored(lists.groupBy("is_word", "range").applyInArrow(
        _answers((shared["string"].to_numpy(np.int64).astype(U64), shared["n"].to_numpy(np.int64))),
        "block long, is_word boolean, n_keys long, keys binary, answers binary, n_words long, n_distinct long"), f"{folder}/answers")

    ends = sizes["ends"]
    totals = answers.agg(F.sum("n_words"), F.sum("n_distinct")).head()
    schema = StructType([texts.schema["row"], *[StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
                         *[StructField(c, DoubleType()) for c in ("base_score", "score")]])
    return texts.groupBy("block").cogroup(answers.where("block is not null").select("block", "is_word", "n_keys", "keys", "answers").groupBy("block")) \
        .applyInArrow(_scores(ends, (totals[0] or 0) + ends, (totals[1] or 0) + int(ends > 0), schema), schema)
