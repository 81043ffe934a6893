"""The main text of made-up pages, and of broken ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from freightflow.llm.webtext import extract_texts, main_text, page_blocks

# Made up, like all pages here.
PROSE = "The lake lies in the north of the country and is known for the birds that rest on it in spring."
SHORT = "It is deep."


def _text(*blocks):
    return "\n\n".join(blocks)


def test_article_among_everything_else():
    page = f"""<!doctype html><html><head><title>Lake</title><style>p {{}}</style>
      <script>document.write("<p>no</p>")</script></head><body class="has-sidebar"><form action="/">
      <header><a href="/">Home</a> {PROSE}</header><nav><ul><li><a href="/a">Birds</a><li><a href="/b">Lakes</a></ul></nav>
      <div class="cookie-notice"><p>{PROSE}</p><button>OK</button></div>
      <article><header><h1>The&nbsp;lake &amp; its birds</h1></header><p>{SHORT}<p>{PROSE}<br>See <a href=x>the map</a>.
      <aside><p>{PROSE}</p></aside><div class="ad">Buy boats.</div><!-- {PROSE} --><ul><li>Ducks<li>Geese &#x1F986;</ul>
      <p>{SHORT}</p><p><a href="/next">Next article</a></p><section id="comments"><p>{PROSE}</p></section></article>
      <aside>{PROSE}</aside><footer>&copy; {PROSE}</footer></form></body></html>"""
    prose = PROSE + " See the map."
    assert main_text(page) == _text("The lake & its birds", SHORT, prose, "Ducks", "Geese \U0001f986", SHORT)


def test_page_without_an_article_element():
    page = f"""<div><a href=/>Home</a> | <a href=/b>Birds</a></div><div id=content><h1>Lake</h1><p>{PROSE}</p><p>{SHORT}</p></div>
      <div><p><a href=/c>Imprint</a></p><p>All rights reserved</p></div>"""
    assert main_text(page) == _text("Lake", PROSE, SHORT)


def test_texts_that_no_rule_decides():
    assert main_text("<p>One</p><p>Two") == _text("One", "Two")
    assert main_text("no markup, a < b &amp c") == "no markup, a < b & c"
    assert main_text("<nav>Menu</nav><article><h1>湖</h1><p>湖很深。</p></article>") == _text("湖", "湖很深。")
    assert main_text("<div><a href=/>家</a></div><div><h1>湖</h1><p>湖很深。</p></div>") == _text("湖", "湖很深。")
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == main_text("<script>x = 1") == ""


def test_pages_of_a_table(spark):
    rows = [(1, "u", f"<p>{PROSE}</p>", "x"), (1, "u", f"<p>{PROSE}</p>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_texts(pages).collect()), key=str) == [(1, "u", PROSE)] * 2 + [(None, None, "")]
    assert extract_texts(pages.limit(0)).count() == 0


TAGS = ["<p>", "</p>", "<div>", "</div>", "<article>", "</article>", "<a href='x'>", "</a>", "<li>", "</li>", "<td>", "<![x[", "<!-", "<!--", "-->"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*TAGS, "<br/>", "word ", "&am", "&#xD800;", "<", "<script>", "</script>", "\x00", "'", '"'])))
def test_broken_pages_are_read_to_their_end(parts):
    blocks = page_blocks("".join(parts))
    assert all(block.text == " ".join(block.text.split()) and block.main is not None for block in blocks)
    if not {"<script>", "<!--", "<!-", "<![x[", "<", "'", '"'} & set(parts):
        words = sum(block.text.count("word") for block in blocks)
        assert words == parts.count("word ")
