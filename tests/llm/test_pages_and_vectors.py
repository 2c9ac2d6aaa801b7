"""Operators on web pages and embeddings, on small made-up rows."""

import time

import numpy as np

from workline.llm.html_text import content_side, main_text, page_texts, text_blocks
from workline.llm.url_filter import propagated, url_verdicts
from workline.llm.vector_dedup import cell_links, near_vectors

PAGE = """<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body class="home"><header><h1>Site</h1></header>
<div id="sidebar"><p>A long text beside the article that goes on about nothing in particular for many words.</p></div>
<div class="wrap"><h2>Title &amp; more</h2><p>First paragraph of the page, with enough words to count as text.</p><p>Short.
<p>Another   paragraph<br>with a <a href=x>link</a> in it, and more words to say.</div>
<section class="comments"><p>Great post, I enjoyed it a lot and will come back.</p></section><form>Name <input></form>
<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><footer>end</footer>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("Title & more\nFirst paragraph of the page, with enough words to count as text.\nShort.\n"
                               "Another paragraph with a link in it, and more words to say.")
    assert main_text(None) == main_text("") == main_text("<nav><a href=x>a</a></nav>") == ""
    assert main_text("<article>" + "<p>A</p>" * 3000 + "</article>").count("\n") == 2999


def test_names_do_not_outweigh_long_text():
    long = "<p>" + "Many words of an article that goes on and on for a while. " * 4 + "</p>"
    text = main_text(long)
    for frame in ('id="content" class="has-sidebar"', 'class="no-sidebar"', 'class="sidebar-right"'):
        assert main_text(f"<div {frame}><h1>Title</h1>{long * 3}</div><div class='sidebar'><p>Read this too</p></div>") == "\n".join(["Title", *[text] * 3])
    page = f"<div class='content'><div class='post-header'><h1>The title</h1></div>{long}<div class='share'><p>Share this page</p></div></div>"
    assert main_text(page) == f"The title\n{text}"


def test_broken_pages_keep_their_text():
    long = "Many words of an article that goes on and on for a while. " * 4
    article = f"<article><p>{long}</p></article>"
    for before in ("<button>", "<select><option>", "<svg>", "<noscript>", "<head>", "<script src=/a/>var a = 1;</script>", "<button/>", "</div></p>"):
        assert long.strip() in main_text(before + article), before
        assert "var a" not in main_text(before + article)
    assert main_text(f"{article}<script>var a = 1;") == long.strip()


def test_long_broken_pages_take_seconds():
    for piece in ("<b ", "<i>", "<div>", "<!x ", "<a '", '<a "', "<button>", "<div></p></span></b1>", "<blockquote>a", "<!--", "</x"):
        start = time.monotonic()
        text_blocks(piece * (1_000_000 // len(piece)))
        assert time.monotonic() - start < 30, piece


def test_cut_is_minimal():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 7))
        good, bad = rng.integers(0, 9, n).tolist(), rng.integers(0, 9, n).tolist()
        edges = {(i, j): int(rng.integers(0, 6)) for i in range(n) for j in range(i + 1, n)}
        cost = lambda side: sum(b if s else g for s, g, b in zip(side, good, bad)) + sum(w for (i, j), w in edges.items() if side[i] != side[j])
        assert cost(content_side(good, bad, edges)) == min(cost([k >> i & 1 == 1 for i in range(n)]) for k in range(2**n))


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Only text on this page here.</p>"), (2, None, None)], "page_id long, url string, html string")
    assert sorted(map(tuple, page_texts(pages).collect())) == [(1, "u", "Only text on this page here.", 28), (2, None, "", 0)]
    assert page_texts(pages.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1?q", "http://a.example.net/de/1", "https://x.org/fr/2#t", "https://x.org/en", "http://example.com/de/", "net/", None, "x://net"]
    rows = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = [tuple(r)[1:5] for r in url_verdicts(rows).orderBy("page_id").collect()]
    assert found == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/1", "net/", "block"), ("x.org", "/fr/2", "org/fr/", "allow"),
                     ("x.org", "/en", None, "allow"), ("example.com", "/de/", "example.com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
                     ("net", "", None, "allow")]


def test_hosts_that_link_to_blocked_ones(spark):
    rows = [(1, "http://spam.net/", ""), (2, "http://ring.org/", '<a href="http://SPAM.net/x">'), (3, "http://good.org/", "<a href='/spam.net'>")]
    found = {r.host: r.verdict for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {"spam.net": "block", "ring.org": "block", "good.org": "allow"}


def test_only_links_to_follow_count(spark):
    ordinary = "".join(f'<a class="x" href="http://h{k}.org/">' for k in range(10))
    page = ordinary + '<script src="http://spam.net/a.js"></script><!-- <a href="//spam.net/"> --><img src="//spam.net/x.png"><script>"<a href=//spam.net>"'
    rows = [(1, "http://spam.net/", ""), (2, "http://shop.org/", page), (3, "http://once.org/", ordinary + "<a href=http://spam.net/>")]
    found = {r.host: r.verdict for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {"spam.net": "block", "shop.org": "allow", "once.org": "allow"}


def test_widely_linked_blocked_hosts_block_their_linkers(spark):
    rows = [(0, "http://spam.net/", "")] + [(k, f"http://h{k}.org/", '<a href="http://spam.net/">') for k in range(1, 300)]
    rows += [(301, "http://good.org/", '<a href="http://fine.org/">'), (302, "http://fine.org/", "")]
    found = {r.host: r.verdict for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {host for host, verdict in found.items() if verdict == "allow"} == {"good.org", "fine.org"}


def test_scores_follow_links(spark):
    links = spark.createDataFrame([("a", "b", 1), ("a", "c", 3), ("b", "a", 1)], "source string, target string, n long")
    found = {r.host: r.score for r in propagated(links, spark.createDataFrame([("trust", "a")], "kind string, host string")).collect()}
    a = 0.15 / (1 - 0.85**2 / 4)
    assert abs(found["a"] - a) < 2e-3 and abs(found["c"] - 0.85 * 0.75 * a) < 2e-3


def test_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    x = np.repeat(centres, 10, axis=0) + rng.standard_normal((400, 16)) * np.tile([0, 0, 0.1, 0.2, 0.3], 80)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None, 1.0]), (1005, [1.0, 0.0]), (1006, [2.0, 0.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    assert sum(found[k].n_links for k in range(400)) >= 0.99 * links.sum()
    assert all(found[k].n_links <= links[k] for k in range(400))
    assert [found[k].n_links for k in range(1000, 1007)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[1006].component_id == 1005 and not found[1006].kept


def test_a_pair_counts_in_its_first_table_only():
    units, keys = np.ones((2, 1)), np.array([[1, 5], [1, 5]])
    one, same = np.ones(2, np.int64), np.zeros(2, np.int64)
    assert cell_links(units, one, keys, 0, same, 0.9)[0].tolist() == [1, 1]
    assert cell_links(units, one, keys, 1, same, 0.9)[0].tolist() == [0, 0]
