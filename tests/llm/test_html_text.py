"""Main text of made-up pages with menus, adverts, comments, broken markup and host templates."""

from __future__ import annotations

from panelquant.llm.common import read_text_table
from panelquant.llm.html_text import Node, extract_text, main_text, match_trees, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy {n}</div>
<div class="cookie-notice">We use cookies {n}</div><aside>See also {n}</aside>
<article><header><h1>Title {n}</h1></header><p><b>First &amp; <i>fore</i>most {n}<br>line<p>Second&nbsp;one<ul><li>a{n}<li>b</ul>
<p>Follow us for more stories</p><table><tr><td>1<td>{n}</table>tail {n}<form><input name=q>Search</form>
<section id="readerComments"><p>Great {n}</p></section></article><div class="sidebarRight">More</div><footer>&copy; x</footer>
</body></html>"""


def wanted(n, notice):
    blocks = [f"Title {n}", f"First & foremost {n} line", "Second one", f"a{n}", "b", "Follow us for more stories", f"1 {n}", f"tail {n}"]
    return "\n\n".join(b for b in blocks if notice or b not in ("Follow us for more stories", "Second one", "b"))


def test_single_page():
    assert main_text(PAGE.format(n=5)) == wanted(5, notice=True)


def test_broken_and_plain_pages():
    assert main_text("") == main_text("<div>") == main_text("<!-- x") == ""
    assert main_text("just text & more") == "just text & more"
    assert main_text("<div id=menu>m</div><div>a<div>b</div>c</div></div></p>d") == "a\n\nb\n\nc\n\nd"
    assert main_text("<p>" + "x " * 100000) == ("x " * 100000).strip()
    assert len(main_text("<div>" * 3000 + "deep").split()) == 1


def test_constant_nodes_of_a_host_are_dropped(spark):
    rows = [(i, f"http://a.com/{i}", PAGE.format(n=i)) for i in range(30)]
    rows += [(100 + i, f"http://b.com/{i}", PAGE.format(n=7)) for i in range(30)]  # copies of one page: no template
    rows += [(200, None, PAGE.format(n=1)), (201, "http://a.com/", None), (None, "http://a.com", ""), (100, "http://b.com/0", "<p>x")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, host string")
    got = extract_text(pages).collect()
    assert len(got) == len(rows)
    text = {(r["page_id"], r["url"]): r["text"] for r in got if r["text"] != "x"}
    assert all(text[i, f"http://a.com/{i}"] == wanted(i, notice=False) for i in range(30))
    assert all(text[100 + i, f"http://b.com/{i}"] == wanted(7, notice=True) for i in range(1, 30))
    assert text[200, None] == wanted(1, notice=True) and text[201, "http://a.com/"] == ""


def test_constant_texts_that_some_pages_lack_and_small_hosts(spark):
    page = lambda n, notice: f"<div>Story {n}</div><p>More {n}</p><div><p>End {n}</p></div>" + "<p>All rights reserved</p>" * notice
    rows = [(h * 100 + i, f"http://h{h}.com/{i}", page(f"{h} {i}", i > 1)) for h in range(40) for i in range(20)]
    rows += [(9000 + i, f"http://few.com/{i}", page(i, True)) for i in range(3)]
    versions = "<div>One story</div><p>told again</p><div><p>with another end</p></div><p>{}</p>"
    rows += [(9100 + i, f"http://versions.com/{i}", versions.format(i)) for i in range(3)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert not any("All rights reserved" in text for text in got.values())
    assert all(f"Story {h} {i}" in got[h * 100 + i] for h in range(40) for i in range(20))
    assert all(got[9100 + i] == f"One story\n\ntold again\n\nwith another end\n\n{i}" for i in range(3))


def test_tree_match_keeps_order():
    leaf = lambda *labels: Node("body", [], [Node(x) for x in labels])
    size, _ = match_trees(leaf("nav", "div", "p", "footer"), leaf("div", "nav", "p", "p", "footer"))
    assert size == 4


def test_every_page_once(spark, small, odd):
    for root in (small, odd):
        assert page_texts(spark, root).count() == read_text_table(spark, root, "pages").count()
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
