"""Vector search against brute force, and page extraction on made-up pages."""

import numpy as np
import pytest

from starloom.llm import mainhtml, neighbours, queries, topk
from starloom.llm.vectors import usable


def brute(x, ids, every, k, score):
    best = {}
    for i, q in zip(ids, x, strict=True):
        if i % every == 0:
            s = score(q)
            order = [j for j in np.lexsort((ids, -s)) if ids[j] != i][:k]
            best[int(i)] = [(int(ids[j]), s[j]) for j in order]
    return best


def stored(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)


def test_top_products_are_exact(spark, sf001):
    ids, x = stored(spark, sf001)
    whole = np.floor(x * 256).astype(np.int64)
    found = {}
    for r in queries.top_products(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute(whole, ids, 50, 5, lambda q: whole @ q)


def test_neighbours_recall(spark, sf001):
    ids, x = stored(spark, sf001)
    found = {}
    for r in queries.nearest_vectors(spark, sf001).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    best = brute(x, ids, 20, 20, lambda q: x @ q)
    assert set(found) == set(best)
    assert np.mean([len(found[q].keys() & {i for i, _ in best[q]}) / len(best[q]) for q in best]) >= 0.9
    assert all(found[q][i] == pytest.approx(s, abs=1e-12) for q in best for i, s in best[q] if i in found[q])


def test_neighbours_recall_in_a_full_block():
    """Made-up vectors without any structure, as many as are searched at a time."""
    x, ids = np.random.default_rng(5).standard_normal((4096, 64)), np.arange(4096)
    length = np.linalg.norm(x, axis=1).max()
    found = {q: set(near.tolist()) for q, near, _ in neighbours.count_collisions((ids[::20], x[::20]), (ids, x), 20, length, 11)}
    best = brute(x, ids, 20, 20, lambda q: x @ q)
    assert np.mean([len(found[q] & {i for i, _ in best[q]}) / 20 for q in best]) >= 0.9


@pytest.mark.parametrize("n", [1, 7, 255, 256, 600])
def test_verified_neighbours_collide_in_enough_windows(n):
    """Made-up vectors, each twice and with ids that repeat, against windows opened without sorted arrays."""
    x, ids, k = np.repeat(np.random.default_rng(n).standard_normal((-(-n // 2), 6)), 2, axis=0)[:n], np.arange(n) // 3, 5
    length = np.sqrt((x * x).sum(axis=1)).max()
    axes = neighbours.projections(7, 11)
    hashed = x @ axes[:-1] + np.sqrt(np.maximum(length**2 - (x * x).sum(axis=1), 0))[:, None] * axes[-1]
    centres = x @ axes[:-1] * (length / np.linalg.norm(x, axis=1, keepdims=True))
    expected = []
    for own, q, centre in zip(ids, x, centres, strict=True):
        close, width = np.zeros(n, bool), neighbours.WIDTH * length
        while close.sum() < min(4 * k + neighbours.VERIFIED * n, (ids != own).sum()) or width == neighbours.WIDTH * length:
            inside = (hashed >= centre - width) & (hashed <= centre + width)
            close = (inside.sum(axis=1) >= neighbours.THRESHOLD * neighbours.PROJECTIONS) & (ids != own)
            width *= neighbours.GROWTH
        scores = (x[close] * q).sum(axis=1)
        order = np.lexsort((ids[close], -scores))[:k]
        expected.append((int(own), ids[close][order].tolist(), scores[order].tolist()))
    found = [(q, i.tolist(), s.tolist()) for q, i, s in neighbours.count_collisions((ids, x), (ids, x), k, length, 11)]
    assert sorted(found) == sorted(expected)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [0.0, 0.0]), (5, [1.0, 1.0]), (6, [1.0, 1.0]), (7, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = usable(table, "embedding")
    found = topk.top_inner_products(vectors, vectors.where("id = 0"), 2).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 5, 3), (2, 6, 3)]
    vectors = usable(table, "embedding", allow_zero=False)
    assert {r.vec_id for r in neighbours.nearest(vectors, vectors.where("id = 0"), 5).collect()} == {5, 6}
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


#: A made-up page with the branches that are not main text, unclosed elements and character references.
PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body>
<header><p>no</p></header><nav><ul><li><a href=x>no</a></ul></nav><!-- <p>no</p> --><div class="cookie-notice">no</div>
<article><h1>Title &amp; more</h1><p><b>First   line<br>goes on.<p>Sec<i>ond</i> &lt;b&gt;<span hidden>no</span></p>
<form><label>no</label></form><div id="comments"><p>no</p></div></article><aside>no</aside><footer>no</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "https://a.example/1", PAGE, "x"), (2, None, None, "x"), (3, "https://a.example/2", "", "x"), (4, "bad url", "plain &eacute; text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in mainhtml.main_text(pages, mainhtml.style_trees(pages)).collect()}
    assert found == {1: "Title & more\nFirst line goes on.\nSecond <b>", 2: "", 3: "", 4: "plain é text"}


def test_repeated_branches_are_removed(spark):
    """Made-up pages of one site without an article element: the box that never changes goes, the changing one stays."""
    html = "<div class=box><p>Always the same</p></div><div class=body><p>Story {0}</p></div>"
    pages = spark.createDataFrame([(i, f"http://b.example/{i}", html.format(i)) for i in range(8)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in mainhtml.main_text(pages, mainhtml.style_trees(pages)).collect()}
    assert found == {i: f"Story {i}" for i in range(8)}


def texts_of(spark, htmls):
    """Main texts of pages of one site, in order."""
    pages = spark.createDataFrame([(i, f"http://c.example/{i}", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in mainhtml.main_text(pages, mainhtml.style_trees(pages)).orderBy("page_id").collect()]


def test_copies_of_a_page_empty_no_text(spark):
    """Made-up pages without an article element: nine fetches of one page and another page."""
    html = "<html><body><div class=body><p>Story {0}</p></div></body></html>"
    assert texts_of(spark, [html.format(i // 9) for i in range(10)]) == ["Story 0"] * 9 + ["Story 1"]


def test_repeated_boxes_in_articles_are_removed(spark):
    """Made-up pages: a box in every article goes; an article shown on many pages, each with other text around it, stays."""
    html = "<main><p>Seen {1} times</p><article><p>Story {0}</p><div class=box><p>Always the same</p></div></article></main>"
    assert texts_of(spark, [html.format(i, i) for i in range(8)]) == [f"Seen {i} times\nStory {i}" for i in range(8)]
    box = "\nAlways the same"
    assert texts_of(spark, [html.format("A", i) for i in range(8)]) == [f"Seen {i} times\nStory A{box}" for i in range(8)]


@pytest.mark.parametrize(
    "html",
    [
        '<article><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>',
        '<main><div class="page-header"><h1>Title</h1></div><p>Text</p></main>',
        '<div class="has-sidebar"><article><h1>Title</h1><p>Text</p></article><div class="sidebar">no</div></div>',
        '<body><form id="page"><nav>no</nav><div><h1>Title</h1><p>Text</p></div></form></body>',
        '<div><form><main><h1>Title</h1><p>Text</p></main></form></div>',
        '<article><h1>Title</h1><p>Text</p></article><aside><article>no</article></aside>',
    ],
)
def test_layout_names_lose_no_main_text(html):
    """Made-up pages whose headline or article is in an element with a telling name."""
    assert [text for _, _, text in mainhtml.text_blocks(html)] == ["Title", "Text"]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<article><p title=it's>One.</p><p>Two isn't gone.</p></article>", ["One.", "Two isn't gone."]),
        ("<p title='a>b' class=x>One</p>", ["One"]),
        ("<p data-id=menu title='class=menu'>One</p>", ["One"]),
        ("<p class=menu class=text>One</p><p>Two</p>", ["Two"]),
        ('<p title="never closed>One</p><p>Two</p>', ["One", "Two"]),
    ],
)
def test_attributes_are_read_as_browsers_do(html, texts):
    """Made-up pages with quotes, tags and layout names inside attribute values."""
    assert [text for _, _, text in mainhtml.text_blocks(html)] == texts
