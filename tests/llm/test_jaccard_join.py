"""The similarity join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import re

from routestats.llm.jaccard_join import similar_texts
from routestats.session import checkpoint_root

FOLD = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_components(rows, percent):
    sets = []
    for _, text in rows:
        words = re.findall("[^ \t-\r]+", (text or "").translate(FOLD))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    least = {}
    for (doc, _), c in zip(rows, component):
        least[c] = min((d for d in (doc, least.get(c)) if d is not None), default=None)
    return sorted(((doc, len(s), least[c]) for (doc, _), s, c in zip(rows, sets, component)), key=str)


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)

    def prose(n):
        return ["".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(n)]

    def changed(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = "".join(rng.choices("xyz", k=6))
        return words

    original, banner = prose(200), prose(60)
    texts = [original] + [changed(original, n % 7) for n in range(80)]  # similarity from 1 to 0.7
    texts += [original[:n] for n in range(140, 200, 4)]  # ends cut off
    texts += [banner + prose(rng.randint(10, 40)) for _ in range(60)]  # a shared passage that makes nobody similar, or just so
    texts += [prose(n) for n in (1, 4, 5, 6, 20_000)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, "  \n"), (903, "two words"), (904, "TWO\twords"), (3, rows[3][1]), (3, rows[3][1]), (None, rows[7][1]),
             (None, "nobody's own words are here"), (905, "la " * 900), (906, "la " * 30)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, shingle string, least int")
    for percent in (80, 60):
        got = sorted((tuple(r) for r in similar_texts(docs, percent=percent).collect()), key=str)
        assert got == plain_components(rows, percent)


def test_no_documents(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_intermediate_tables_take_less_room_than_the_texts(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(100):
        words = [str(draw.randrange(1000)) for _ in range(2000)]
        texts += [" ".join(words), " ".join([*words[:-20], *"abcdefghij"])]
    root = checkpoint_root(spark).removeprefix("file:") + "/routestats"
    known = set(glob.glob(f"{root}/similar-texts-*"))
    rows = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(200)}
    (folder,) = set(glob.glob(f"{root}/similar-texts-*")) - known
    written = sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))
    assert 0 < written < sum(map(len, texts))
