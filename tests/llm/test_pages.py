"""Operators on web pages, over small made-up pages."""

from __future__ import annotations

import re
import time

import pytest

from driftguard.llm.main_text import main_text, main_text_of
from driftguard.llm.site_lines import drop_site_lines

STORY = "It was late, and the rain had not stopped; nobody came."
PAGE = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies. Really, we do, and often.</div><article><h1>Rain &amp; wind</h1><p>{STORY} <b>{STORY}</b>
<p>Short<br>one.</p><ul><li>first<li>second</ul></article><div id="comments"><p>{STORY} Great, I say.</p></div>
<div>Prev</div><aside>{STORY}</aside><form>Name <input></form><footer>&copy; us</footer><script>var x = "</p>";</script></body>"""


def test_article_without_what_surrounds_it(spark):
    assert main_text(PAGE) == f"Rain & wind {STORY} {STORY} Short one. first second"
    assert main_text("plain   text &lt;b&gt;") == "plain text <b>" and main_text("") == main_text("<p><div></p>") == ""
    rows = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id int, html string").select(main_text_of("html").alias("t")).collect()
    assert [r.t for r in rows] == ["", "x"]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=post>{}</div>", "{}"])
def test_short_and_very_long_parts_of_an_article_stay(around):
    paragraphs = [f"{STORY} " * 7 + f"Part {k}." for k in range(10)]
    table = "<table>" + "<tr><td>cell<td>12<td>7<td>x<td>y" * 5 + "</table>"
    for part in (table, "<ul>" + "<li>item" * 50 + "</ul>", f"<pre>{'word ' * 2400}</pre>"):
        body = "<h1>Rain</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs[:5]) + part + "".join(f"<p>{p}</p>" for p in paragraphs[5:])
        page = f"<html><body><div><ul>{'<li><a href=/>Home</a>' * 9}</ul></div>{around.format(body)}<div>Prev</div></body></html>"
        own = " ".join(re.sub("<[^>]*>", " ", part).split())
        assert main_text(page) == " ".join(["Rain", *paragraphs[:5], own, *paragraphs[5:]])


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='post no-comments'", "div class='page sticky-header'", "div class='entry share-enabled'", "form"])
def test_an_element_around_the_article_never_hides_it(wrapper):
    paragraphs = "".join(f"<p>{STORY} {k}" for k in range(9))
    page = f"<body><{wrapper}><div class=site-menu>Menu, please.</div><h1>Rain</h1>{paragraphs}<div class=post-comments>{f'<p>{STORY}' * 30}</div></{wrapper.split()[0]}></body>"
    assert main_text(page) == " ".join(["Rain", *(f"{STORY} {k}" for k in range(9))])


def test_unclosed_tags_cost_little():
    started = time.process_time()
    assert main_text(f"<div>{STORY}" * 5000).count(STORY) == 5000
    assert time.process_time() - started < 10


def test_lines_of_a_site_go_and_others_stay(spark):
    rows = [(f"http://A.example/{i}", f"<p>Menu</p><p>own {i}<br>Menu</p>" + "<i>rare</i>" * (i < 2)) for i in range(10)]
    odd = [("http://b.example/", "<p>Menu</p>"), (None, "<p>Menu</p>"), ("not a url", "x"), ("http://a.example/", None)]
    pages = spark.createDataFrame(rows + odd, "url string, html string").selectExpr("*", "'mine' as host", "1 as lines")
    out = drop_site_lines(pages)
    assert out.columns == [*pages.columns, "site_text"]
    found = {(r.url, r.html): r.site_text for r in out.collect()}
    assert [found[row].lines for row in rows[:3]] == [["own 0", "rare"], ["own 1", "rare"], ["own 2"]] and found[rows[0]].n_removed == 2
    assert [found[row].lines for row in odd] == [["Menu"], ["Menu"], ["x"], []]
    assert drop_site_lines(pages.limit(0)).collect() == []
