"""The main text of pages: made-up pages with everything that isn't the article, and odd markup."""

import pytest
from pyspark.sql import functions as F

from tabrisk.llm.page_text import extract_text, main_text

LONG = "The river rose in the night, and by dawn, as the bells rang, the lower streets were under water."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(5)) + "</ul>"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style><script>let a = '</p>' + \"<p>no</p>\";</script></head><body>{body}</body></html>"


ARTICLE = f"<h1>Flood</h1><p>{LONG}</p><p>Short.</p><ul><li>One</li><li>Two</li></ul><p>{LONG}</p>"
WANTED = f"Flood\n{LONG}\nShort.\nOne\nTwo\n{LONG}"

PAGES = {
    "article": (page(f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{LONG}</aside><footer>&copy; Site</footer>"), WANTED),
    "plain boxes": (page(f'<div id="top">{MENU}</div><div id="wrap"><div class="text">{ARTICLE}</div><div class="sidebar"><p>{LONG}</p></div></div><div>{MENU}</div>'), WANTED),
    "heading beside its text": (page(f'<div id="wrap"><h1>Flood</h1><div class="text"><p>{LONG}</p><p>{LONG}</p></div></div>'), f"Flood\n{LONG}\n{LONG}"),
    "things inside the article": (
        page(f'<main><article><header><h1>Flood</h1></header><div class="ad-slot">Buy now, buy here.</div><p>{LONG}</p><form><p>{LONG}</p></form><section id="comments"><article><p>{LONG}</p></article></section></article></main>'),
        f"Flood\n{LONG}",
    ),
    "notices": (page(f'<div class="cookie-notice"><p>{LONG} {LONG}</p></div><div hidden><p>{LONG}</p></div><div class="content has-sidebar"><p>{LONG}</p></div>'), LONG),
    "a form around the page": (page(f"<form><article><p>{LONG}</p></article><input><button>Send</button></form>"), LONG),
    "a table for layout": (page(f"<table><tr><td>{MENU}<td><p>{LONG}<p>{LONG}</table>"), f"{LONG}\n{LONG}"),
    "boxes as paragraphs": (page(f"<div>{LONG}</div><div>Short.</div><div>{LONG}</div>"), f"{LONG}\nShort.\n{LONG}"),
    "several parts": (page(f"<div><section><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p></section></div>"), f"{LONG}\n{LONG}\n{LONG}"),
    "open elements": (f"<article><h1>A &lt;b&gt; c</h1><p><b>One<br>two &amp three<p>four <i>five</i>\n\t&nbsp;six<!-- no --> <script>no</script>seven<a href=", "A <b> c\nOne two & three\nfour five six seven"),
    "hidden words": (page('<p>Seen <span class="ad">not <span>this</span> or this</span> and seen.</p>'), "Seen and seen."),
    "one short word": (page("<article><p>Word.</p></article>"), "Word."),
    "only a menu": (page(f"<nav>{MENU}</nav>"), ""),
    "no markup": ("just  text", "just text"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_is_kept(name):
    html, wanted = PAGES[name]
    assert main_text(html) == wanted


def test_deep_and_long_pages_are_read_whole():
    assert main_text("<div>" * 20_000 + "<p>Deep.</p>") == "Deep."
    assert main_text(page("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>")).count("\n") == 19_999


def test_tables_of_pages(spark):
    rows = [(1, PAGES["article"][0], "old"), (1, PAGES["article"][0], "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").withColumn("n_chars", F.lit("old"))
    found = extract_text(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, WANTED, len(WANTED))] * 2 + [(None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
