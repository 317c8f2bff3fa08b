"""Main text of made-up web pages of several layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodstream.llm.pages import extract_pages, page_text

LONG = "A sentence of the article that goes on for a while. " * 6


def _layouts() -> dict[str, tuple[str, str]]:
    """Name -> page and its main text."""
    text = LONG.strip()
    return {
        "article": (f"<nav>Home</nav><article><h1>T</h1><p>{LONG}<p>Tom &amp; Jerry&#39;s</article><footer>(c)</footer>",
                    f"T\n\n{text}\n\nTom & Jerry's"),
        "classes": (f"<div class='site-header'><h1>Site</h1></div><div class='post-7'><h2>T</h2><p>{LONG}</p>"
                    f"<div class='ad-slot'>Buy</div><p>End</p></div><div id='comments'><p>{LONG * 9}</p></div>",
                    f"T\n\n{text}\n\nEnd"),
        "wrapper": (f"<form id='f'><input><main class='with-sidebar'><header><h1>T</h1></header><p>{LONG}</p>"
                    "<form><p>Your mail</p></form></main></form><div class='sidebar'>Links</div>", f"T\n\n{text}"),
        "inside": ("<article><script>if (a</p>b) x()</script><style>p{}</style><p>one<br>two <b>bo</b>ld&nbsp; 1 < 2</p>"
                   "<ul><li>x<li>y</ul><!-- <p>gone</p> --><div class='cookie-notice'>OK?</div></article>",
                   "one two bold 1 < 2\n\nx\n\ny"),
        "broken": (f"</div><article><p><b>{LONG}<p>cut off <!-- here", f"{text}\n\ncut off"),
        "menu only": ("<nav><a href='/'>Home</a></nav><footer>(c)</footer>", ""),
    }


@pytest.mark.parametrize("name", _layouts())
def test_one_page(name):
    html, text = _layouts()[name]
    assert page_text(f"<!DOCTYPE html><html><head><title>T</title></head><body>{html}", []) == text


def test_pages_of_a_host_decide_together(spark):
    def story(text: str, beside: str) -> str:
        return f"<body><div class='story s12'><p>{text}</p></div><div class='box'><p>{beside}</p></div>"
    host = "https://News.example.org/a"
    rows = [*[(i, host, story(f"{LONG} {i}", "More")) for i in range(20)],
            (50, host, story("Short news.", LONG)),             # would choose the box by itself
            (51, host, f"<body><section><p>{LONG}</p></section>"),  # has none of the host's containers
            (52, "http://other.example.org", story("Short news.", LONG)),
            (53, None, story(LONG, "More")), (54, "not a url", None), (None, host, ""), (53, None, story(LONG, "More"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string") \
        .withColumns({name: F.lit("mine") for name in ("text", "host", "paths", "page", "path")})
    found = extract_pages(pages).select("page.page_id", "page.path", "text").collect()
    assert len(found) == len(rows) and all(r.path == "mine" for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == f"{LONG} 3".strip().replace("  ", " ")
    assert texts[50] == "Short news."
    assert texts[51] == texts[52] == texts[53] == LONG.strip()
    assert texts[54] == texts[None] == ""
    assert extract_pages(pages.where("false")).count() == 0


def test_long_and_deep_pages():
    assert page_text("<p>" + "word " * 200_000, []).count("word") == 200_000
    assert page_text("<div>" * 20_000 + "deep", []) == "deep"
