"""Removal of byte strings that a corpus holds more than once, by a depth-limited radix sort of suffixes.

Only the first 400 bytes of a suffix matter, so suffixes are never put in full
order: passes from the most significant digit down split them into groups,
groups of one leave at once, and the groups left after the last digit are
exactly the repeated 400-byte windows.

* The first digit of a window is its 200-byte piece with the least hash, the
  leftmost of equals. Neighbouring windows mostly share that piece, so one
  record stands for a whole run of suffixes, about 90 on average.
* Runs whose piece occurs once hold no repeated window. Runs that agree in
  every byte are repeated as a whole.
* Runs that agree in the piece and differ around it are where a repeated
  passage begins or ends. They are split into 16 windows at a time by the bytes
  these share, and then into single windows.

Texts are bytes here, since a repeated window may begin inside a character.

Passages are found in the same way with words in place of bytes: a text is then
the sequence of its words' hashes, and a window is a number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from routestats.llm.hashing import U64, WHITE_SPACE, RangeHash, mix, separator_table, slabs, text_buffer, word_bounds
from routestats.llm.tables import as_rows, stored
from routestats.session import new_work_dir

WINDOW_BYTES = 400
#: The shortest passage that counts as repeated when texts are compared by words.
PASSAGE_WORDS = 51
GROUPED_WINDOWS = 16
SLAB_BYTES = 512 << 10
_POSITION_BITS = 30
RUN_COLUMNS = "row_key long, first long, last long, at long, key long, span long"
GROUP_COLUMNS = f"{RUN_COLUMNS}, begin long"
CONTEXT_COLUMNS = "row_key long, begin long, first long, last long, at long, piece long, bytes binary"


_SPACES = separator_table(WHITE_SPACE)
#: Bytes that may stand around a word without being part of it: all ASCII characters but digits and letters.
_AROUND = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: First bytes of the characters of Chinese and Japanese, which are written without spaces.
_UNSPACED = np.isin(np.arange(256), range(0xE3, 0xEA))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and per row the index of its first word; a character of an unspaced script is a word."""
    starts, ends, _ = word_bounds(data, offsets, _SPACES)
    single = np.flatnonzero(_UNSPACED[data])
    if len(single):
        # Such a character has three bytes, and what follows it begins a word too.
        after = np.minimum(single + 3, len(data))
        begins = np.unique(np.r_[starts, single, after[~np.isin(after, ends)]])
        ends = np.minimum(ends[np.searchsorted(starts, begins, side="right") - 1], np.r_[begins[1:], len(data)])
        starts = begins
    return starts, ends, np.searchsorted(starts, offsets)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words without the punctuation around them; a word of punctuation alone is taken whole."""
    at = np.arange(len(data))
    begins = np.minimum.accumulate(np.where(_AROUND[data], len(data), at)[::-1])[::-1][starts]
    stops = np.maximum.accumulate(np.where(_AROUND[data], 0, at + 1))[ends - 1]
    bare = (begins < ends) & (stops > starts)
    return RangeHash(data)(np.where(bare, begins, starts), np.where(bare, stops, ends))


def _symbols(texts: pa.Array, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """What windows consist of, and the row offsets in it: the bytes of the texts, or the hashes of their words."""
    data, offsets = text_buffer(texts)
    if not by_words:
        return data, offsets
    starts, ends, first = _words(data, offsets)
    cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(data), SLAB_BYTES))), len(starts)]
    hashes = [_word_hashes(data[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
              for a, b in zip(cuts, cuts[1:]) if a < b]
    return np.concatenate([np.zeros(0, U64), *hashes]), first


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value in each window of ``width`` values; of equal ones the leftmost."""
    keyed = (values >> U64(_POSITION_BITS) << U64(_POSITION_BITS)) | np.arange(len(values), dtype=U64)
    rows = np.full(-(-len(values) // width) * width, ~U64(0))
    rows[:len(values)] = keyed
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])
    return (least & U64((1 << _POSITION_BITS) - 1)).astype(np.int64)


def _runs_of(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same piece; no run leaves its row."""
    piece = window // 2
    hashes = RangeHash(data)
    at = np.arange(len(data) - piece + 1)
    pieces = hashes(at, at + piece)
    owner = _sliding_argmin(pieces, window - piece + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(owner)]
    fits = np.arange(len(owner)) + window <= offsets[row + 1]
    changes = (owner[1:] != owner[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fits & np.r_[True, changes | ~fits[:-1]])
    last = np.flatnonzero(fits & np.r_[changes | ~fits[1:], True])
    owner, row = owner[first], row[first]
    shape = (owner - first).astype(U64) << U64(32) | (last - first).astype(U64)
    return {"row": row, "first": first - offsets[row], "last": last - offsets[row], "at": owner - offsets[row],
            "piece": pieces[owner], "span": mix(hashes(first, last + window) + mix(shape))}


def _runs(window: int, by_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 1, SLAB_BYTES):
            data, offsets = _symbols(slab.column(1), by_words)
            # A very long text is read in overlapping parts, so that memory stays bounded.
            for begin in range(0, max(1, len(data) if len(slab) == 1 else 1), SLAB_BYTES):
                part = data[begin:begin + SLAB_BYTES + window - 1] if len(slab) == 1 else data
                if len(part) < window:
                    continue
                found = _runs_of(part, offsets if len(slab) > 1 else np.array([0, len(part)]), window)
                yield pa.record_batch([
                    slab.column(0).take(pa.array(found["row"])),
                    *(pa.array((found[k] + begin).astype(np.int64)) for k in ("first", "last", "at")),
                    *(pa.array(found[k].view(np.int64)) for k in ("piece", "span")),
                ], names=["row_key", "first", "last", "at", "key", "span"])

    return run


def _repeated(items: DataFrame, folder: str) -> DataFrame:
    """Items whose key occurs more than once; ``mixed`` says whether items of that key differ in their span."""
    groups = (items.groupBy("key").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
              .where("n > 1").select("key", (F.col("low") < F.col("high")).alias("mixed")))
    return items.join(stored(groups, folder), "key")


def _contexts(window: int, by_words: bool):
    """The bytes, or hashes of words, that each listed run covers, from ``begin`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 1, SLAB_BYTES):
            data, offsets = _symbols(slab.column(1), by_words)
            runs = slab.column(2)
            row = np.repeat(np.arange(len(slab)), pc.list_value_length(runs).to_numpy())
            first, last, at, piece = (runs.flatten().field(i).to_numpy() for i in range(4))
            pieces = [data[a:b].tobytes() for a, b in zip(offsets[row] + first, offsets[row] + last + window)]
            yield pa.record_batch([slab.column(0).take(pa.array(row)), pa.array(first), pa.array(first), pa.array(last),
                                   pa.array(at), pa.array(piece), pa.array(pieces, pa.binary())],
                                  names=["row_key", "begin", "first", "last", "at", "piece", "bytes"])

    return run


def _split(window: int, size: int, by_words: bool):
    """Cut runs into groups of ``size`` windows; ``key`` covers the bytes that all of them share, ``span`` all their bytes.

    Groups are counted from the run's piece, so that equal windows of different
    texts fall into the same group. A group keeps its run's ``begin``: a run that
    is cut where a very long text is has its piece in common with the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_key, begin, first, last, at, piece = (batch.column(i).to_numpy() for i in range(6))
            data, offsets = text_buffer(batch.column(6))
            if by_words:
                data, offsets = data.view(U64), offsets // U64().itemsize
            low, high = (at - last) // size, (at - first) // size
            n = high - low + 1
            of = np.repeat(np.arange(len(batch)), n)
            group = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[of]
            left, right = at[of] - (group * size + size - 1), at[of] - group * size
            shift = (offsets[:-1] - begin)[of]
            hashes = RangeHash(data)
            shared = hashes(right + shift, left + window + shift)
            left, right = np.maximum(left, first[of]), np.minimum(right, last[of])
            span = hashes(left + shift, right + window + shift)
            shape = (at[of] - right).astype(U64) << U64(32) | (right - left).astype(U64)
            yield pa.record_batch([
                pa.array(row_key[of]), pa.array(left), pa.array(right), pa.array(at[of]),
                pa.array(mix(shared + mix(piece[of].view(U64) + group.astype(U64))).view(np.int64)),
                pa.array(mix(span + mix(shape)).view(np.int64)), pa.array(begin[of]),
            ], names=["row_key", "first", "last", "at", "key", "span", "begin"])

    return run


def _removal(window: int, by_words: bool):
    names = ["row", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 1, SLAB_BYTES):
            data, offsets = text_buffer(slab.column(1))
            if by_words:
                starts, ends, first = _words(data, offsets)
            kept, removed, spans = [], [], []
            for i, ranges in enumerate(slab.column(2)):
                own = data[offsets[i]:offsets[i + 1]]
                if ranges.is_valid:
                    firsts, lasts = (ranges.values.field(k).to_numpy() for k in (0, 1))
                    stops = lasts + window
                    if by_words:
                        firsts, stops = starts[first[i] + firsts] - offsets[i], ends[first[i] + stops - 1] - offsets[i]
                    edges = np.bincount(firsts, minlength=len(own) + 1) - np.bincount(stops, minlength=len(own) + 1)
                    covered = np.cumsum(edges[:-1]) > 0
                    kept.append(own[~covered].tobytes())
                    removed.append(int(covered.sum()))
                    spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
                else:
                    kept.append(own.tobytes())
                    removed.append(0)
                    spans.append(0)
            yield pa.record_batch([
                slab.column(0), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            ], names=names)

    return run


def remove_repeated_text(docs: DataFrame, text_col: str = "text", window: int = WINDOW_BYTES, by_words: bool = False) -> DataFrame:
    """Per document: ``row`` (its other columns), the remaining ``text``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Every byte goes that lies in a string of ``window`` bytes which also starts
    elsewhere in the corpus, in the same document included. All copies go, and
    strings are judged on the input, not on what is left of it. ``n_spans``
    counts maximal runs of removed bytes and ``kept_sha256`` digests the bytes
    that remain; ``text`` drops characters of which only a part remains. A NULL
    text counts as empty, repeated rows are copies of each other, and an empty
    table gives an empty one.

    With ``by_words`` a window is a number of words instead. Words lie between
    white space and are equal whatever punctuation and white space is around them.
    """
    folder = new_work_dir(docs.sparkSession, "repeated-text")
    rows = as_rows(docs, text_col).withColumn("row_key", F.xxhash64("row", "text"))
    texts = rows.select("row_key", "text")
    runs = texts.mapInArrow(_runs(window, by_words), RUN_COLUMNS)
    found = stored(_repeated(runs, f"{folder}/pieces"), f"{folder}/runs")

    mixed = found.where("mixed")
    variants = stored(mixed.groupBy("key", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "first", "last", "at")).alias("one")), f"{folder}/variants")
    copies = mixed.join(variants.where("n > 1"), ["key", "span"], "left_semi")
    edges = (variants.select("one.*", "key").groupBy("row_key")
             .agg(F.collect_list(F.struct("first", "last", "at", "key")).alias("runs")))
    contexts = stored(texts.join(edges, "row_key").mapInArrow(_contexts(window, by_words), CONTEXT_COLUMNS), f"{folder}/contexts")
    groups = stored(_repeated(contexts.mapInArrow(_split(window, GROUPED_WINDOWS, by_words), GROUP_COLUMNS), f"{folder}/shared"), f"{folder}/groups")
    ends = groups.where("mixed").select("row_key", "at", "begin", "first", "last").join(
        contexts.select("row_key", "at", "begin", "piece", "bytes"), ["row_key", "at", "begin"])
    windows = _repeated(ends.select("row_key", "begin", "first", "last", "at", "piece", "bytes")
                        .mapInArrow(_split(window, 1, by_words), GROUP_COLUMNS), f"{folder}/windows")

    whole = [found.where("not mixed"), copies, groups.where("not mixed"), windows]
    ranges = reduce(DataFrame.unionByName, [w.select("row_key", "first", "last") for w in whole])
    ranges = ranges.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("text", StringType()),
                         *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept_sha256", StringType())])
    return rows.join(ranges, "row_key", "left").select("row", "text", "ranges").mapInArrow(_removal(window, by_words), schema)
