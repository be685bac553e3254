"""Phrases whose words keep company more often than chance, mined with stripes.

Each phrase so far (a prefix) keys a counter of the words that follow it.
Blocks of text build such stripes for prefixes of one to three words, and
stripes of the same prefix are merged element by element. A merged element is
the frequency of the prefix with one more word. The totals of prefixes, the
frequencies of what remains behind a cut, and the most frequent longer phrase
around a phrase are all read from that one table.

Stripes travel as sorted, compressed arrays of phrase hashes. The hash of a
phrase is its prefix' hash, rotated, XOR the next word's hash. So neither prefix
nor next word is sent: 24 bits of the next word's hash are, which find the few
words it can be, and the right one leads to a known prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routestats.llm.hashing import FOLDED_BYTE_VALUES, U64, RangeHash, separator_table, slabs, text_buffer, word_bounds
from routestats.llm.tables import small_batches, stored
from routestats.llm.tokens import ragged
from routestats.session import new_work_dir

LEAST_COUNT = 30
LONGEST = 4
REPORTED = 2000
#: A phrase is part of a longer one that has at least this share of its occurrences.
SUBSUMED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

SLAB_BYTES = 1 << 20
#: How many words of text have their stripes built together, and how much text gives the stripes that one task merges.
BLOCK_WORDS = 1_200_000
RANGE_BYTES = 12 << 20
_ROTATION = 21
_TAG_BITS = 24
_PIECE_ENDS = separator_table(b".,;:!?\n\x0b\x0c\r")
_SEPARATORS = separator_table(b" \t") | _PIECE_ENDS

_WORD = "lang string, word string, phrase long, hash long, n long"
_PART = "part int, entries long, phrases binary, tags binary, counts binary"
_STRIPE = "phrase long, tag long, n long"


def _language_hash(lang: str) -> np.uint64:
    data = np.frombuffer(f"lang {lang}".encode(), np.uint8)
    return RangeHash(data)(np.array([0]), np.array([len(data)]))[0]


def _longer(prefixes: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return (prefixes << U64(_ROTATION) | prefixes >> U64(64 - _ROTATION)) ^ nexts


def _prefix(phrase: Column, last: Column) -> Column:
    """The hash of a phrase without its last word."""
    rotated = phrase.bitwiseXOR(last)
    return F.shiftrightunsigned(rotated, _ROTATION).bitwiseOR(F.shiftleft(rotated, 64 - _ROTATION))


def _packed(values: np.ndarray) -> bytes:
    """An array compressed with the first, second and further bytes of its values together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = n * np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(-1, n).T).view(kind).ravel()


def _words_of(langs: pa.Array, texts: pa.Array):
    """Of each word its hash, the hash of its language and whether a piece begins there; then what is needed to spell them."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    words = RangeHash(data, FOLDED_BYTE_VALUES)(starts, ends)
    names = langs.dictionary_encode()
    keys = np.array([_language_hash(name) for name in names.dictionary.to_pylist()], U64)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    lang = names.indices.to_numpy()[row]
    # A piece begins with a text and behind a mark.
    marks = np.concatenate([[0], np.cumsum(_PIECE_ENDS[data])])[starts]
    begins = np.ones(len(words), bool)
    begins[1:] = (row[1:] != row[:-1]) | (marks[1:] != marks[:-1])
    return words, keys[lang], begins, (data, starts, ends, names.dictionary, lang)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each few texts by language: the stripe of the empty prefix."""
    for slab in slabs(batches, 1, 2 * SLAB_BYTES):
        words, langs, _, (data, starts, ends, names, lang) = _words_of(slab.column(0), slab.column(1))
        phrases = _longer(langs, words)
        found, at, counts = np.unique(phrases, return_index=True, return_counts=True)
        lengths = (ends - starts)[at]
        spelled = pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(data[ragged(starts[at], lengths)]))
        yield pa.record_batch([names.take(pa.array(lang[at])), pc.ascii_lower(spelled).cast(pa.string()), pa.array(found.view(np.int64)),
                               pa.array(words[at].view(np.int64)), pa.array(counts)], names=["lang", "word", "phrase", "hash", "n"])


def _stripes(n_parts: int):
    """The stripes of each block of text, cut into ranges of their phrases' hashes."""
    edges = np.array([(part << 64) // n_parts for part in range(1, n_parts)], U64)

    def built(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words, langs, begins = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        piece = np.cumsum(begins, dtype=np.int32)
        phrases = _longer(langs, words)
        del langs, begins
        for length in range(2, LONGEST + 1):
            phrases = _longer(phrases[:len(words) - length + 1], words[length - 1:])
            within = np.flatnonzero(piece[length - 1:] == piece[:len(phrases)])
            found, at, counts = np.unique(phrases[within], return_index=True, return_counts=True)
            tags = (words[within[at] + length - 1] & U64((1 << _TAG_BITS) - 1)).astype(np.uint32)
            bounds = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
            own = [(part, slice(a, b)) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.record_batch([
                pa.array([part for part, _ in own], pa.int32()), pa.array([at.stop - at.start for _, at in own], pa.int64()),
                # Sorted hashes lie close together, so their distances are short numbers.
                pa.array([_packed(np.diff(found[at], prepend=U64(0))) for _, at in own], pa.binary()),
                pa.array([_packed(tags[at]) for _, at in own], pa.binary()),
                pa.array([_packed(counts[at].astype(np.uint32)) for _, at in own], pa.binary()),
            ], names=["part", "entries", "phrases", "tags", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_words = [], 0
        for slab in slabs(batches, 1, SLAB_BYTES):
            parts.append(_words_of(slab.column(0), slab.column(1))[:3])
            n_words += len(parts[-1][0])
            if n_words >= BLOCK_WORDS:
                yield from built(parts)
                n_words = 0
        if n_words:
            yield from built(parts)

    return run


def _merge(least: int):
    """Merge the stripes of one range and keep the phrases that occur at least ``least`` times."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: tuple[list[np.ndarray], ...] = ([], [], [])
        for batch in parts:
            for n, *packed in zip(*(batch.column(name).to_pylist() for name in ("entries", "phrases", "tags", "counts"))):
                for column, values, kind in zip(columns, packed, (U64, np.uint32, np.uint32)):
                    column.append(_unpacked(values, n, kind))
                columns[0][-1] = np.cumsum(columns[0][-1], dtype=U64)
        phrase, tag, count = map(np.concatenate, columns)
        for column in columns:
            column.clear()
        order = np.argsort(phrase, kind="stable")
        phrase = phrase[order]
        begins = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]])
        total = np.add.reduceat(count[order], begins, dtype=np.int64)
        begins, total = begins[total >= least], total[total >= least]
        yield pa.record_batch([pa.array(phrase[begins].view(np.int64)), pa.array(tag[order[begins]].astype(np.int64)), pa.array(total)],
                              names=["phrase", "tag", "n"])

    return run


def _phrase(words: Column, first: int | Column = 1, length: int | Column | None = None) -> Column:
    """Words of an array, from the ``first`` on, with a space between them."""
    return F.array_join(F.slice(words, first, F.size(words) if length is None else length), " ")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one to four words (``lang``, ``words``, ``phrase``, ``n``), and all words of each language (``lang``, ``n``)."""
    small_batches(docs.sparkSession)
    folder = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    vocabulary = stored(texts.mapInArrow(_vocabulary, _WORD).groupBy("lang", "word", "phrase", "hash").agg(F.sum("n").alias("n")), f"{folder}/words")
    n_parts = max(1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    merged = stored(texts.mapInArrow(_stripes(n_parts), _PART).groupBy("part").applyInArrow(_merge(least), _STRIPE), f"{folder}/stripes")

    words = vocabulary.where(F.col("n") >= least)
    level = words.select("lang", "phrase", F.array("word").alias("words"), "n")
    levels = [level]
    tag = F.col("hash").bitwiseAND(F.lit((1 << _TAG_BITS) - 1))
    spelled = stored(merged.join(words.select("lang", "word", "hash", tag.alias("tag")), "tag")
                     .select("lang", "phrase", _prefix(F.col("phrase"), F.col("hash")).alias("prefix"), "word", "n"), f"{folder}/spelled")
    for length in range(2, LONGEST + 1):
        # A frequent phrase has a frequent prefix, which was spelled in the step before.
        level = stored(spelled.join(level.select("lang", "words", F.col("phrase").alias("prefix")), ["lang", "prefix"])
                       .select("lang", "phrase", F.concat("words", F.array("word")).alias("words"), "n"), f"{folder}/phrases-{length}")
        levels.append(level)
    phrases = reduce(DataFrame.unionByName, levels).select("lang", "words", _phrase(F.col("words")).alias("phrase"), "n")
    return phrases, vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The best collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are folded to lower case (A-Z) and cut at the marks ``.,;:!?`` and line
    ends; words lie between spaces and tabs. A phrase has two to four words and
    occurs ``a`` >= ``least`` times. Cut in two, its parts occur ``l`` and ``r``
    times, and the cut scores 2,000,000 * a / (l + r), rounded down; the phrase
    has the score of its weakest cut, the first of equals. A phrase is left out
    where a longer one around it has 80 % of its occurrences. ``n`` is the number
    of words of the language. The first ``reported`` by score, then ``a``, then
    phrase are returned.

    A NULL text is empty, a NULL language is ``und``, repeated rows count each
    time, and other columns play no part. An empty table gives an empty one.
    """
    phrases, totals = phrase_counts(docs, text_col, lang_col, least)
    exact = "cast({} as decimal(20,0))".format
    known = phrases.select("lang", "phrase", "n")
    longest = F.size("words")
    cuts = (phrases.where(longest > 1).withColumn("k", F.explode(F.sequence(F.lit(1), longest - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", _phrase(F.col("words"), 1, F.col("k")).alias("first"),
                    _phrase(F.col("words"), F.col("k") + 1).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr(f"({SCORE_SCALE} * {exact('a')}) div ({exact('l')} + {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), longest - 1), lambda length: F.transform(
        F.sequence(F.lit(1), longest - length + 1), lambda first: _phrase(F.col("words"), first, length))))
    around = (phrases.where(longest > 2).select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * {exact('longer')} < {SUBSUMED_PERCENT} * {exact('a')}")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
