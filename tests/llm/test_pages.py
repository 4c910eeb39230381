import time

from kerbside.llm.pages import Tree, Wrapper, extract_text, main_text, matched

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header class=top>Site</header>
<nav><ul><li>Menu<li>More</ul></nav><div class="ad">Buy</div><!-- <p>no</p> --><article><h1>A &amp; B</h1>
<p>One  <b>bo</b>ld&nbsp;word<br>next<p>Two &lt;tags&gt;<script>var x = "</p>";</script> end
<ul><li>x<li>y</ul><section id="comments"><p>First!</p></section><aside>See</aside></article><footer>&copy; us</footer></body></html>"""


def test_article():
    assert main_text(ARTICLE) == "A & B One bold word next Two <tags> end x y"


def test_odd_markup():
    assert main_text("") == "" and main_text("plain &eacute; text") == "plain é text"
    assert main_text("a < b <p>c</p> <a href='x>y'>d</a></div></div> <p title=\"un>e") == "a < b c d e"
    assert main_text("<script>never closed <p>x") == ""
    assert main_text("<p>" * 3000 + "deep") == "deep"
    assert main_text("<div>" * 3000 + "x" * 100_000, Wrapper("div.>p.", frozenset(), "")) == "x" * 100_000


def test_names_of_the_layout():
    for page in (
        '<body class="has-sidebar"><p>Story</p></body>',
        '<body class="fixed-header"><div class="content with-sidebar"><p>Story</p></div><div class="sidebar">See</div></body>',
        '<div class="content with-sidebar"><article>Story</article></div><div id="comments"><article>Yes</article></div>',
        '<article class="post comments-open"><div class="entry no-ads">Story</div><div class="share">Send</div></article>',
        '<article>Story</article><div id="comments"><article>Yes</article><article>No</article><article>So</article></div>',
        '<main class="menu-open"><p>Story</p></main><div class="related"><article>More</article></div>',
        '<div class="page menu-open"><div class="menu">All</div><main><p>Story</p></main></div>',
    ):
        assert main_text(page) == "Story", page
    assert main_text("<div class=menu>" * 3000 + "x") == "x"


def test_the_largest_marked_region():
    story = "A long story. " * 9
    for page, want in (
        (f"<main><p>{story}</p></main><article>Teaser</article>", story),
        (f"<main><h1>Head</h1><article><p>{story}</p></article></main><article>Second</article>", f"Head {story}Second"),
        (f'<div><p>{story}</p></div><article class="card">Teaser</article>', f"{story}Teaser"),
        (f'<article><div class="notice-board">Board</div><ul class="search-results"><li>{story}</ul><div class="comments-list">No</div></article>', f"Board {story}"),
    ):
        assert main_text(page) == want.strip(), page


def test_long_pages_take_little_time():
    started = time.perf_counter()
    assert main_text("<div>" * 200_000 + "deep") == "deep"
    assert len(main_text("<article>" + "<div class='a b'><p>some words of text</div>" * 25_000)) == 475_000 - 1
    names = [tuple(f"{side}{i}" for i in range(2000)) for side in "ab"]
    matched(*(Tree.of([("body", f"div.{x}") for x in (*side, "end")]) for side in (names[0], names[0][:1999])))
    assert time.perf_counter() - started < 15


def test_the_element_with_the_text_that_varies(spark):
    """Nothing but the alignment tells here what the content is: no article, no telling names."""
    page = "<div class=xa><p>Link {0} a</p></div><div class=xb><h1>Head {0}</h1><p>{1}</p><h2>Sources</h2></div><div class=xc>Buy {0} now</div>"
    rows = [(i, "http://a.example/", page.format(i, f"Long story {i} " * 9)) for i in range(9)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} " + (f"Long story {i} " * 9).strip() for i in range(9)}
    rows = [(i, url, "<article>" + html.replace("h2>", "h3>") + "</article>") for i, url, html in rows]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("Sources" in text for text in got.values())


def test_tree_matching():
    page = Tree.of([("body", "div.a", "p"), ("body", "div.a", "ul"), ("body", "footer")])
    other = Tree.of([("body", "nav"), ("body", "div.b", "p"), ("body", "footer")])
    size, pairs = matched(page, other)
    assert int(size) == 4 and pairs[("body", "div.a", "p")] == ("body", "div.b", "p") and ("body", "div.a", "ul") not in pairs


def test_template_of_a_host(spark):
    rows = [(i, f"http://a.example/{i}", f"<div class=c{chr(97 + i)}><p>Story {i}</p><div>All rights reserved</div></div>") for i in range(12)]
    rows += [(50, "http://b.example/", "<p>Story</p><div>All rights reserved</div>"), (51, None, "<p>x</p>"), (52, "http://a.example/", None), (53, "odd", ""), (3, *rows[3][1:])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host", "3 AS path")
    got = sorted((r.page_id, r.text) for r in extract_text(table).collect())
    want = [(i, f"Story {i}") for i in (*range(12), 3)] + [(50, "Story All rights reserved"), (51, "x"), (52, ""), (53, "")]
    assert got == sorted(want)
    assert extract_text(table.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    page = "<p>Story {}</p>{}<div>All rights reserved</div>"
    rows = [(i, "http://a.example/", page.format(i, "")) for i in range(12)]
    rows += [(20 + i, f"http://a.example/{i}", f"<!-- {i} -->" + page.format("x", "<blockquote>Quoted</blockquote>")) for i in range(15)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(12)}, **{20 + i: "Story x Quoted" for i in range(15)}}


def test_small_hosts_and_rare_layouts(spark):
    rows = [(i, "http://a.example/", f"<p>Story {i}</p><div>All rights reserved</div>") for i in range(2)]
    rows += [(10 + i, "http://b.example/", f"<p>Story {i}</p><div>All rights reserved</div>") for i in range(12)]
    rows += [(30 + i, "http://b.example/", f"<section><h2>Printed</h2><p>Story {i}</p></section>") for i in range(3)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i % 10 if i < 20 else i - 10 if i < 30 else i - 30}" for i, *_ in rows}
