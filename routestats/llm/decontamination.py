"""Passages of benchmark items inside training documents, found with an FM-index per shard of the corpus.

A benchmark item is searched by its windows of ten words. Shards are runs of
whole documents of bounded size. A shard's index covers the stretches whose
words all occur in the benchmark, since no window can match anywhere else; the
windows are then searched backwards in it, located, and merged into spans.

The benchmark is split by words into parts of bounded size. Each part is sent to
the tasks in turn, so a benchmark of any size can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.llm.hashing import FOLDED_BYTE_VALUES, RangeHash, separator_table, slabs, text_buffer, word_bounds
from routestats.llm.phrase_index import PhraseIndex
from routestats.llm.tables import as_documents, as_rows, stored
from routestats.session import new_work_dir

WINDOW_WORDS = 10
PART_WORDS = 1_000_000
SHARD_BYTES = 4 << 20
#: All ASCII characters but digits and letters end a word.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SEPARATORS = separator_table(SEPARATORS)
_HIT_COLUMNS = ("row_key long, n_words long, spans array<struct<first: long, last: long, begin: long, end: long>>, "
                "items array<string>")


def keyed(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, text, row_key): ``row_key`` is a hash of the whole row, equal for repeated rows."""
    return as_rows(docs, text_col).withColumn("row_key", F.xxhash64("row", "text"))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    return RangeHash(data, FOLDED_BYTE_VALUES)(starts, ends), starts, ends, first


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slab in slabs(batches, 1, SHARD_BYTES):
        words, _, _, first = _words(slab.column(1))
        yield pa.record_batch([slab.column(0), pa.ListArray.from_arrays(first.astype(np.int32), pa.array(words.view(np.int64)))],
                              names=["item", "words"])


class Phrases:
    """The distinct windows of some items, by length, and the items that each belongs to."""

    def __init__(self, items: list[tuple[str, np.ndarray]], width: int):
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(np.concatenate([words for _, words in items]))
        by_length: dict[int, tuple[list, list]] = {}
        for item, (_, words) in enumerate(items):
            symbols = np.searchsorted(self.vocabulary, words) + 1
            length = min(width, len(symbols))
            rows, owners = by_length.setdefault(length, ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(symbols, length))
            owners.append(np.full(len(rows[-1]), item))
        self.by_length = {n: (np.concatenate(rows), np.concatenate(owners)) for n, (rows, owners) in by_length.items()}

    def occurrences(self, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, number of words, item) of every window found in a shard's words; ``row`` is each word's document."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        # Number the stretches of known words within a document, and keep those a window fits in.
        breaks = np.r_[True, known[1:] != known[:-1]] | np.r_[True, row[1:] != row[:-1]]
        stretch = np.cumsum(breaks) - 1
        long_enough = np.bincount(stretch, minlength=1)[stretch] >= min(self.by_length)
        place = np.flatnonzero(known & long_enough)
        none = np.zeros(0, np.int64)
        if not len(place):
            return none, none, none
        # A symbol beyond the vocabulary keeps stretches apart.
        gaps = np.r_[0, np.cumsum(stretch[place][1:] != stretch[place][:-1])]
        text = np.full(len(place) + gaps[-1], len(self.vocabulary) + 1)
        text[np.arange(len(place)) + gaps] = at[place] + 1
        origin = np.zeros(len(text), np.int64)
        origin[np.arange(len(place)) + gaps] = place
        index = PhraseIndex(text)
        firsts, lengths, owners = [none], [none], [none]
        for length, (phrases, owner) in self.by_length.items():
            low, high = index.search(phrases)
            n = high - low
            suffixes = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            firsts.append(origin[index.locate(suffixes)])
            lengths.append(np.full(len(suffixes), length))
            owners.append(np.repeat(owner, n))
        return np.concatenate(firsts), np.concatenate(lengths), np.concatenate(owners)


def _search(phrases: Phrases):
    names = np.array(phrases.names, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slabs(batches, 1, SHARD_BYTES):
            words, starts, ends, first_of = _words(shard.column(1))
            row = np.repeat(np.arange(len(shard)), np.diff(first_of))
            first, length, item = phrases.occurrences(words, row) if len(words) else (np.zeros(0, np.int64),) * 3
            covered = np.cumsum(np.bincount(first, minlength=len(words) + 1) - np.bincount(first + length, minlength=len(words) + 1))[:-1] > 0
            begins = np.flatnonzero(covered & np.r_[True, ~covered[:-1] | (row[1:] != row[:-1])]) if len(words) else first
            closes = np.flatnonzero(covered & np.r_[~covered[1:] | (row[1:] != row[:-1]), True]) if len(words) else first
            text_begin = text_buffer(shard.column(1))[1]
            spans = pa.StructArray.from_arrays([
                pa.array(begins - first_of[row[begins]]), pa.array(closes - first_of[row[begins]]),
                pa.array(starts[begins] - text_begin[row[begins]]), pa.array(ends[closes] - text_begin[row[begins]])],
                names=["first", "last", "begin", "end"])
            found = np.unique(row[first] * len(names) + item)
            yield pa.record_batch([
                shard.column(0), pa.array(np.diff(first_of)),
                pa.ListArray.from_arrays(np.searchsorted(row[begins], np.arange(len(shard) + 1)).astype(np.int32), spans),
                pa.ListArray.from_arrays(np.searchsorted(found // len(names), np.arange(len(shard) + 1)).astype(np.int32),
                                         pa.array(names[found % len(names)], pa.string())),
            ], names=["row_key", "n_words", "spans", "items"])

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of all benchmark parts that touch or overlap."""
    for batch in batches:
        merged = []
        for spans in batch.column(2).to_pylist():
            out: list[dict] = []
            for span in sorted(spans, key=lambda s: s["first"]):
                if out and span["first"] <= out[-1]["last"] + 1:
                    if span["last"] > out[-1]["last"]:
                        out[-1] |= {"last": span["last"], "end": span["end"]}
                else:
                    out.append(dict(span))
            merged.append(out)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(merged, batch.column(2).type), batch.column(3)],
                              names=batch.schema.names)


def _passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """``n_words``, ``spans`` and ``items`` by ``row_key``; repeated rows have one record."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "benchmark-passages")
    words = stored(benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                                    F.col(item_text_col).cast("string").alias("text"))
                   .mapInArrow(_item_words, "item string, words array<long>").where("size(words) > 0"), f"{folder}/items")
    parts = -(-int(words.agg(F.sum(F.size("words"))).head()[0] or 0) // PART_WORDS)
    texts = keyed(docs, text_col).select("row_key", "text")
    if not parts:
        words = spark.createDataFrame([("", [0])], words.schema)  # a phrase that no text has
    found = []
    for part in range(max(parts, 1)):
        rows = words.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(parts, 1))) == part).collect()
        if rows:
            phrases = Phrases([(r["item"], np.array(r["words"], np.int64).view(np.uint64)) for r in rows], width)
            found.append(texts.mapInArrow(_search(phrases), _HIT_COLUMNS))
    whole = reduce(DataFrame.unionByName, found).groupBy("row_key").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return whole.mapInArrow(_merged, _HIT_COLUMNS)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Per document: ``row`` (its other columns), ``n_words``, the ``spans`` inside benchmark windows, the ``items`` they come from.

    Words are letters, digits and all characters beyond ASCII, with A-Z folded
    to a-z. A window is ``width`` consecutive words of an item; an item of fewer
    words is one window. A span has its first and last word and its bytes in the
    text. NULL texts have no words and wordless items no windows. Items with the
    same id are one item, and an item without an id goes by the empty string.
    """
    return keyed(docs, text_col).select("row", "row_key").join(
        _passages(docs, benchmark, text_col, **options), "row_key").drop("row_key")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slab in slabs(batches, 1, SHARD_BYTES):
        texts = slab.column(1).to_pylist()
        for i, spans in enumerate(slab.column(2).to_pylist()):
            if spans:
                data, at, kept = texts[i].encode(), 0, []
                for span in spans:
                    kept.append(data[at:span["begin"]])
                    at = span["end"]
                texts[i] = b"".join([*kept, data[at:]]).decode()
        yield pa.record_batch([slab.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span of benchmark words cut out of its text; other rows and columns stay as they are."""
    rows = keyed(docs, text_col)
    spans = _passages(docs, benchmark, text_col, **options).where("size(spans) > 0").select("row_key", "spans")
    cut = rows.join(spans, "row_key", "left").select("row", "text", "spans")
    return as_documents(cut.mapInArrow(_without_spans, rows.select("row", "text").schema), docs.columns, text_col)
