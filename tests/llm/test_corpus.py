"""The text operators against plain walks of the same rows, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import subprocess
import sys
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, without_repeated_text
from routestats.llm.components import connected_components
from routestats.llm.decontamination import benchmark_passages, remove_benchmark_passages
from routestats.llm.language_model import score_documents
from routestats.llm.licences import KNOWN_LICENCES, licence_digests, scan_licences
from routestats.llm.near_duplicates import drop_near_duplicates, near_duplicates
from routestats.llm.packing import pack_documents
from routestats.llm.phrase_index import PhraseIndex
from routestats.llm.repeated_text import remove_repeated_text
from routestats.llm.token_counts import context_limits, length_histogram
from routestats.llm.tokens import WordEncoder, read_tokenizer
from routestats.llm.toxicity import score_toxicity, train_toxicity


@pytest.fixture
def prose():
    """Seeded random prose: prose(n) gives n words that hardly ever repeat a neighbourhood."""
    rng = random.Random(7)
    return lambda n: " ".join("".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture
def table(spark):
    """documents(rows) as a table with a column that clashes with names operators use."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")

    return make


def _odd_rows(prose):
    """Copies, near copies, shared passages, ties, repeated rows, NULL and empty texts, and a very long one."""
    base, shared = prose(120), prose(80)
    near = base.split()
    near[60] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, f"{prose(40)} {shared} {prose(30)}"), (5, f"{prose(50)} {shared}"), (6, None),
            (7, ""), (8, "two words"), (9, "TWO\twords"), (10, "la " * 3000), (11, prose(20000)), (12, shared), (12, shared), (None, prose(9))]


def test_repeated_windows_are_removed_like_a_plain_search(table, prose):
    rows, window = _odd_rows(prose), 60
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    expected = []
    for (doc, _), text in zip(rows, texts):
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                cut[i:i + window] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~cut])
        expected.append((doc, len(text), int(cut.sum()), kept.decode("utf-8", "ignore")))
    got = remove_repeated_text(table(rows), window=window).select("row.doc_id", "n_bytes", "n_removed", "text").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert remove_repeated_text(table([])).count() == 0


def test_repeated_windows_of_very_long_texts(table):
    rng = np.random.default_rng(5)
    letters = [rng.integers(97, 123, n, dtype=np.uint8).tobytes().decode() for n in (3 << 20, 5 << 19, 500)]
    passage = letters.pop()
    cuts = [(1 << 20) - 250, (2 << 20) - 100]  # the passage lies where long texts are read in parts
    rows = [(i, text[:cut] + passage + text[cut:]) for i, (text, cut) in enumerate(zip(letters, cuts))]
    got = remove_repeated_text(table(rows)).select("row.doc_id", "text", "n_removed", "n_spans").collect()
    assert {r.doc_id: (r.text == letters[r.doc_id], r.n_removed, r.n_spans) for r in got} == {0: (True, 500, 1), 1: (True, 500, 1)}


def test_repeated_passages_of_51_words_are_removed(spark, prose):
    words = [f"w{i}" for i in range(51)]
    passage, short = " ".join(words), " ".join(f"s{i}" for i in range(50))
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    a, b, c, d = (prose(n) for n in (70, 300, 20, 90))
    rows = [(1, f"{a} {passage}. {b}"), (2, f"{c}\n({passage}, {d}"), (3, f"{a[:50]} {short} {c}"), (4, f"{short} {d[:60]}"),
            (5, f"x{unspaced}y"), (6, f"{unspaced} z"), (7, None), (8, "\n".join(words[:50])), (9, " - ".join("abc"))]
    got = dict(without_repeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect())
    expected = {**dict(rows), 1: f"{a}  {b}", 2: f"{c}\n {d}", 5: "xy", 6: " z", 7: ""}
    assert got == expected


def test_near_duplicates_are_the_components_of_a_full_comparison(table, prose):
    rows = _odd_rows(prose)
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))]
    got = near_duplicates(table(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(table(rows)).collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 12]
    assert near_duplicates(table([])).count() == 0


def test_near_duplicates_among_shared_boilerplate(table, prose):
    """Families of copies with more and more words changed, and unrelated texts, all with the same made-up boilerplate."""
    rng, boilerplate, texts = random.Random(5), prose(40), []
    for _ in range(6):
        base = prose(160).split()
        for changed in (0, 1, 2, 3, 4, 5, 6, 9):
            words = list(base)
            for at in rng.sample(range(160), changed):
                words[at] = prose(1) + "x"
            texts.append(f"{boilerplate} {' '.join(words)}")
    texts += [f"{boilerplate} {prose(70)}" for _ in range(250)]
    words = [t.lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in words]
    group = list(range(len(sets)))
    for i in range(48):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: group.index(g) for g in group}
    got = near_duplicates(table(list(enumerate(texts)))).select("doc_id", "component_id").collect()
    assert dict(map(tuple, got)) == {i: least[g] for i, g in enumerate(group)}


def test_one_of_several_repeated_rows_keeps_its_text(spark, prose, tmp_path):
    texts = [prose(120) for _ in range(4)]
    near = f"{texts[3]} more"
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 3 + [(2, texts[2]), (3, texts[2]), (4, texts[3]), (4, near), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = sorted(map(tuple, docs.collect()), key=repr)
    assert left in [sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (4, last), (5, "")], key=repr) for last in (texts[3], near)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_phrases_are_found_where_they_occur():
    text = np.random.default_rng(3).integers(1, 4, 500)
    index = PhraseIndex(text)
    phrases = np.array([[a, b, c] for a in range(1, 6) for b in range(1, 4) for c in range(1, 4)])
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        expected = [i for i in range(498) if (text[i:i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_benchmark_passages(spark, table, prose):
    item = prose(30)
    middle = " ".join(item.split()[5:25])
    docs = table([(1, f"Before, {middle.upper() if middle.isascii() else middle}; after"), (2, prose(50)), (3, None), (4, "Short one!"), (5, "")])
    benchmark = spark.createDataFrame([("b", item), ("a", "short ONE"), ("c", None), (None, "...")], "item_id string, text string")
    found = {r.row.doc_id: (r.n_words, [(s["first"], s["last"]) for s in r.spans], r.items) for r in benchmark_passages(docs, benchmark).collect()}
    assert found == {1: (22, [(1, 20)], ["b"]), 2: (50, [], []), 3: (0, [], []), 4: (2, [(0, 1)], ["a"]), 5: (0, [], [])}
    left = {r.doc_id: r.text for r in remove_benchmark_passages(docs, benchmark).collect()}
    assert left[1] == "Before, ; after" and left[4] == "!" and left[3] is None
    assert benchmark_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_pieces_hold_every_token_once(table, prose):
    rows, encode = _odd_rows(prose), WordEncoder(read_tokenizer())
    pieces = pack_documents(table(rows), read_tokenizer(), max_tokens=256).collect()
    texts = collections.defaultdict(list)
    for p in pieces:
        texts[p.row.doc_id].append((p.start, p.ids))
    for doc in (1, 3, 6, 10, 11):
        ids, _ = encode(pa.array([dict(rows[:12])[doc]], pa.string()))
        assert [t for _, part in sorted(texts[doc]) for t in part] == [*ids, 2]
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    totals = context_limits(length_histogram(table(rows), read_tokenizer())).orderBy(F.desc("context_limit")).first()
    assert totals.tokens_cut == totals.tokens_total == sum(len(p.ids) for p in pieces) - len(rows) and totals.n_longer == 0


def test_packing_keeps_all_limits(spark, prose):
    rows = [(i, prose(3), prose(2 + i % 7)) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, question string, text string").coalesce(1)
    pieces = pack_documents(docs, read_tokenizer(), prompt_col="question", max_tokens=128, max_segments=5, max_loss=60).collect()
    assert max(collections.Counter(p.sequence_id for p in pieces).values()) <= 5
    lengths = collections.Counter()
    for p in pieces:
        lengths[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 for n in lengths.values())
    assert sum(p.length for p in pieces) == sum({p.row.id: p.doc_tokens for p in pieces}.values())


def test_word_encoding_equals_the_tokenizer(prose):
    texts = ["It's A.B, don't!! (x) <|endoftext|> É.", "a b ... c,d 12.5", "", None, "<|ENDOFTEXT|>", prose(200)]
    encoder = WordEncoder(read_tokenizer())
    ids, offsets = encoder(pa.array(texts))
    expected = [encoder._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_language_scores(table, prose):
    rows = [(i, prose(60)) for i in range(40)] + [(50, None), (51, ""), (52, prose(60)[::-1])]
    docs = table(rows)
    got = {r.row.doc_id: r for r in score_documents(docs, F.col("doc_id") < 30).collect()}
    counts = collections.Counter(w for i, t in rows if i < 30 for w in t.split())
    n, kinds = sum(counts.values()) + 30, len(counts) + 1
    for i, t in rows:
        words = (t or "").split()
        base = sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in words) + math.log10(31 / (n + kinds + 1))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].n_tokens == len(words) + 1 and got[i].score < 0
    assert got[5].score > got[35].score  # a text learnt from is likelier than a new one
    assert score_documents(table([]), F.lit(True)).count() == 0


def test_toxic_words_are_learnt(spark, table, prose):
    rows = [(i, f"{prose(30)} {'zonk' if i % 4 == 0 else 'fine'} {prose(20)}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = train_toxicity(table(rows), labels)
    scored = {r.row.doc_id: r.score for r in score_toxicity(table([*rows, (900, None), (901, "")]), model).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and scored[900] == scored[901] < 0.5
    assert train_toxicity(table(rows), labels.limit(0)).scores(pa.array(["zonk"]))[0] < 1e-9


def test_toxic_words_are_known_by_their_beginning(spark, table, prose):
    # Made-up words: every toxic text has one that stands in no other text, but all of them begin alike.
    rows = [(i, f"{prose(30)} {'zonkel' if i % 4 == 0 else ''}{prose(1)}{i} {prose(20)}") for i in range(400)]
    model = train_toxicity(table(rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int"))
    scored = {r.row.doc_id: r.score for r in score_toxicity(table(rows), model).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))


def test_large_groups_of_near_copies_have_few_links(spark, table, prose, monkeypatch):
    base, rng, links = prose(200).split(), random.Random(5), []
    copies = [(i, " ".join("changed" if rng.random() < 0.02 else word for word in base)) for i in range(300)]

    def counted(edges):
        links.append(edges.distinct().count())
        return connected_components(edges)

    monkeypatch.setattr("routestats.llm.near_duplicates.connected_components", counted)
    assert near_duplicates(table(copies)).where("component_id = 0").count() > 250
    assert max(links) < 3 * len(copies)


def test_encoding_starts_no_threads():
    code = """if True:
        import os, pyarrow as pa
        from routestats.llm.tokens import read_tokenizer, word_encoder
        before = len(os.listdir("/proc/self/task"))
        word_encoder(read_tokenizer())(pa.array([" ".join(f"word{i}, {i}" for i in range(9000))]))
        print(len(os.listdir("/proc/self/task")) - before)"""
    environment = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=environment, capture_output=True, text=True, check=True).stdout.strip() == "0"


def test_licences_in_any_layout(spark, table):
    text = "Copyright (c) 2020 Somebody\n\nPERMISSION to use, copy,\n modify and share"
    known = licence_digests(spark, [("Demo-1.0", "Permission to use copy modify and share."), ("MIT", "Released under the MIT License")])
    docs = table([(1, text), (2, "Words.\n  released under the MIT licence.\nMore."), (3, None), (4, "!"), (5, "other")])
    found = {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in scan_licences(docs, known).collect()}
    assert found == {(1, "Demo-1.0", True, 0), (2, "MIT", False, 1)}


def test_licences_wrapped_at_any_width(spark, table):
    known = {text: spdx for spdx, text in KNOWN_LICENCES if len(text) > 500}
    docs, expected = [], {}
    for text, spdx in known.items():
        # Lines that state a copyright stay as they are; all other text is wrapped anew.
        parts = re.split(r"(?m)^(.*Copyright (?:\(C\)|\(c\)|\[).*)$", text)
        layouts = ["\n".join(p if i % 2 else textwrap.fill(p, width, break_long_words=False) for i, p in enumerate(parts))
                   for width in (40, 72, 79, 120)]
        layouts += [text, "\n".join(p if i % 2 else re.sub(r"(?i)\s(copyright|\(c\))", r"\n\1", p) for i, p in enumerate(parts))]
        for layout in layouts:
            expected[len(docs)] = spdx
            docs.append((len(docs), f"Copyright 2020 Somebody\n(c) Some Body, Inc.\ncopyright by Others\n\n{layout}"))
    found = scan_licences(table(docs), licence_digests(spark)).where("whole_text").collect()
    assert {r.doc_id: r.licence for r in found} == expected
    assert set(expected.values()) == {"MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only",
                                      "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"}
