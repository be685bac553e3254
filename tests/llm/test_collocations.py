"""Phrase mining against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from routestats.llm import collocations as mining
from routestats.llm.collocations import collocations

FOLD = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_collocations(rows, least, reported):
    """The same result from counters of every phrase of (lang, text) rows."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        candidates = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        around, ranked = collections.Counter(), []
        for longer, b in candidates.items():
            for inner in {longer[i:i + k] for k in range(2, len(longer)) for i in range(len(longer) - k + 1)}:
                around[inner] = max(around[inner], b)
        for phrase, a in candidates.items():
            if 100 * around[phrase] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                            for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    words = ["New", "york", "cité", "the", "of", "a", "É", "x-y", " ", "city"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " "])
                                                        for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "New York City the")] * 40 + [("en", None), (None, ""), ("fr", "...")]
    # One very long text without a mark, and small blocks and ranges, so that stripes of many blocks are merged.
    rows.append(("de", "new york of " * 20_000))
    monkeypatch.setattr(mining, "BLOCK_WORDS", 500)
    monkeypatch.setattr(mining, "RANGE_BYTES", 50_000)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    for least, reported in ((3, 2000), (9, 7)):
        assert sorted(tuple(r) for r in collocations(docs, least=least, reported=reported).collect()) == plain_collocations(rows, least, reported)


def test_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(spark.createDataFrame([("en", "too few words")], docs.schema)).count() == 0
