from __future__ import annotations

from fleetmart.llm.pages import extract_main_text, text_blocks

# Pages made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a><li>About</ul></nav><!-- ad --><div class="top ad">Buy</div>
<article><header><h1>Title</h1></header><p><b>First &amp;amp; line<br>goes   on<p>Second&nbsp;<i>one</i>!
<div id="comments"><p>Reader says</p></div><form>Name <input></form><ul><li>x<li>y</ul>a &lt;b&gt; < c</article>
<aside>More</aside><footer>&copy; us</footer>"""


def lines(page):
    return [text for _, _, text in text_blocks(page)]


def test_article_blocks_of_a_page():
    assert lines(PAGE) == ["Title", "First &amp; line goes on", "Second one!", "x", "y", "a <b> < c"]
    assert lines("") == lines("<nav>only</nav>") == lines("<script>never closed") == []
    assert lines("just text & more") == ["just text & more"]
    assert lines("<p>a<span class=ad>buy</span>b</p><p>c") == ["ab", "c"]
    assert lines("<div>" * 3000 + "deep" + "</div>" * 10) == ["deep"]


def test_template_text_goes_and_pages_keep_something(spark):
    body = "<div class='x'>Made with care</div><div class='y'>Story {0} of {0}</div>"
    rows = [(i, f"http://Big.example/{i}", body.format(i)) for i in range(60)]
    rows += [(100 + i, "http://copies.example/", "<div>Same everywhere</div>") for i in range(30)]
    rows += [(200, "http://small.example", body.format("s")), (201, None, "<p>no host"), (202, "x", None)]
    rows += [(None, "", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert got[7] == "Story 7 of 7" and got[100] == "Same everywhere"
    assert got[200] == "Made with care\nStory s of s"
    assert (got[201], got[202], got[None]) == ("no host", "", "")
    assert extract_main_text(pages.limit(0)).collect() == []


def extracted(spark, pages):
    rows = [(i, f"http://one.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
            .orderBy("page_id").collect()]


def test_copies_of_a_page_do_not_make_articles_template(spark):
    story = "<article><p>Story {0} begins</p><ul><li>Point {0}</li></ul></article>"
    copies = ["<article><p>This page is gone</p></article>"] * 300
    got = extracted(spark, [story.format(i) for i in range(5)] + copies)
    assert got == [f"Story {i} begins\nPoint {i}" for i in range(5)] + ["This page is gone"] * 300


def test_small_hosts_and_misleading_class_names(spark):
    page = ("<div class='{1}'><p>Story {0} is told here at some length, and it is not like the others</p></div>"
            "<div class='end'>Made with care</div><div class='date'>{0} May</div>")
    for name in ("content no-sidebar", "has-sidebar", "notice"):
        got = extracted(spark, [page.format(i, name) for i in range(4)])
        assert all(text.startswith(f"Story {i} is") and "care" not in text for i, text in enumerate(got)), got


def test_unmarked_menus_and_footers_go_with_their_branch(spark):
    """No element or class name tells anything here."""
    page = ("<div><div><p>Start</p><ul><li><a>News</a><li><a>Sport</a></ul></div><div class='b'><h2>Summary</h2><p>Story {0} in "
            "short</p><h2>Details</h2><p>Story {0} at length</p></div><div class='c'><p>Made with care</p><p>Call us</p></div></div>")
    got = extracted(spark, [page.format(i) for i in range(40)])
    assert got == [f"Summary\nStory {i} in short\nDetails\nStory {i} at length" for i in range(40)]


def test_marked_articles_stay_whole(spark):
    page = ("<article><div class='k'><h2>Summary</h2></div><p>Story {0}</p><ul><li>Read on</li></ul></article><div class='f'>"
            "Made with care</div>")
    assert extracted(spark, [page.format(i) for i in range(40)]) == [f"Summary\nStory {i}\nRead on" for i in range(40)]
