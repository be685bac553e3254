"""Main text of web pages, and exact vector search."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from routestats.llm.main_text import extract_main_text, main_text, read_page
from routestats.llm.vector_search import top_inner_products


def _text(source):
    page = read_page(source)
    return main_text(page.blocks, page.levels)


def test_articles_without_their_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
      <article><h1>A &amp; B</h1><p><b>First<br>line<p>Second &lt;p&gt; &#233;<div class="ad">Buy</div><script>"</p>"</script>
      <ul><li>one<li>two</ul><form>Mail</form><section id="comments"><p>Nice!</p></section></article><footer>(c)</footer>"""
    assert _text(page) == "A & B\nFirst line\nSecond <p> é\none\ntwo"
    assert _text("") == _text("<nav>x</nav>") == "" and _text("a < b") == "a < b"
    assert _text("<header>Site</header><main>M<p>N</main>O") == "M\nN" and _text("<header>Site</header>O") == "O"


def test_long_broken_pages_take_time_in_proportion():
    n, begin = 100_000, time.process_time()
    assert _text("<div>" * n + "deep" + "</b>" * n) == "deep"
    assert _text("one" + "<a " * n).startswith("one<a <a")
    assert _text("<p>" + "<b>" * n + "x" + "<i></i>" * n + "<div>y") == "x\ny"
    assert _text('<a ">"' * n + "z").endswith("z")
    assert len(_text("<div class=a>t" * n)) == 2 * n - 1
    assert time.process_time() - begin < 120


def test_a_sites_template_is_removed(spark):
    body = "<div><p>Welcome to our site</p></div><div><p>Story {}</p></div>"
    rows = [(i, f"https://a.example/{i}", body.format(i)) for i in range(8)] + [(20, "https://b.example/", body.format(20)), (21, None, None)]
    # Copies of one page are no template, however many there are, and a template need not be on many of a host's pages.
    rows += [(30 + i, f"https://c.example/{i}", "<div>Same</div>") for i in range(9)]
    rows += [(50 + i, f"https://a.example/other/{i}", f"<p>Page {i}") for i in range(100)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.row.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {**{i: f"Story {i}" for i in range(8)}, 20: "Welcome to our site\nStory 20", 21: "", **{30 + i: "Same" for i in range(9)},
                     **{50 + i: f"Page {i}" for i in range(100)}}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_search_equals_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)))]
    vectors += [(i, vectors[0][1]) for i in range(300, 320)]  # ties
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    expected = set()
    for q in range(0, 320, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(320), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, top_inner_products(table, F.col("vec_id") % 10 == 0).collect())) == expected
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_search_with_an_outlier_names_no_vector_twice(spark):
    # One far larger vector makes every cell wide, so that bounds say little and many vectors are read.
    for size in (1e3, 1e9):
        vectors = np.random.default_rng(2).normal(size=(600, 8))
        vectors[7] = size
        table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        whole = np.floor(256 * vectors).astype(np.int64)
        expected = []
        for q in range(0, 600, 50):
            scores = whole @ whole[q]
            best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
            expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
        assert sorted(map(tuple, top_inner_products(table, F.col("vec_id") % 50 == 0).collect())) == expected
