"""Main text of pages. All pages here are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from postmarket.llm.page_text import main_text, page_text

HEADING = "How the bridge was built"
PARAGRAPHS = ["The first stones were laid in spring, when the river stood low and the road was dry.",
              "Short.",
              "By autumn both towers stood, and the masons' guild sent for rope, oak and a second crane "
              "from the harbour, which took until the first snow to arrive.",
              "Nobody paid a toll for the first ten years & all were glad of it."]
BODY = "".join(f"<p>{text.replace('&', '&amp;')}</p>" for text in PARAGRAPHS)
WANTED = "\n\n".join([HEADING, *PARAGRAPHS])
MENU = "<ul>" + "".join(f'<li><a href="/{k}">Section number {k}</a></li>' for k in range(9)) + "</ul>"

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>x</title><style>p {{}}</style></head><body>
        <header><h1>The Daily Page</h1></header><nav>{MENU}</nav><article><header><h1>{HEADING}</h1></header>
        {BODY}<aside>See also: bridges of the world, in forty volumes.</aside></article>
        <section id="comments"><h2>Comments</h2><article class="comment"><p>{'A long reply. ' * 60}</p></article>
        </section><footer>&copy; all rights</footer><script>var t = "</p><p>no text";</script></body></html>""",
    "plain containers": f"""<body><div class="site-header">Page</div><div>{MENU}</div><div><h1>{HEADING}</h1>
        <div>{BODY}</div></div><div class="cookie-notice">We use cookies. {'Please agree. ' * 20}</div>
        <div class="ad">Buy two cranes, pay for one, only this week and only here in our shop.</div></body>""",
    "open tags": f"""<BODY><NAV>{MENU}</NAV><MAIN CLASS="has-sidebar"><H1>{HEADING}</H1>
        {BODY.replace('</p>', '<br>').replace('<p>', '<P><b>')}<form><p>Your name</p><input></form></MAIN>""",
    "marked around the article": f"""<div class="page with-sidebar"><div class="sidebar">{'Latest news. ' * 30}</div>
        <article>{'<h2>' + HEADING + '</h2>' + BODY}<!-- ad > --></article></div>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_left(name):
    assert page_text(PAGES[name]) == WANTED


def test_random_articles_come_back_whole():
    for seed in range(60):
        picks = random.Random(seed)
        texts = [" ".join(picks.choice(["ox", "plough", "été", "field,", "1 < 2"]) for _ in range(
            picks.choice([1, 3, 20, 400]))) for _ in range(picks.randint(1, 12))]
        blocks = [picks.choice(["<p>{}</p>", "<h2>{}</h2>", "<p><b>{}", "<blockquote>{}</blockquote>",
                                "<p>\n{}<br></p>"]).format(
            text.replace("<", "&lt;").replace(" ", picks.choice([" ", "\n ", " <i></i>"])))
            for text in texts]
        html = f"<nav>{MENU}</nav><article>{''.join(blocks)}</article><footer>{'end ' * 50}</footer>"
        assert page_text(html) == "\n\n".join(texts), seed


def test_cells_and_lines_are_spaces_within_a_block():
    html = "<article><table><tr><td>one<td>two</tr><tr><td>three</table><p>a<br>b</article>"
    assert page_text(html) == "one two\n\nthree\n\na b"


@pytest.mark.parametrize("part", ["<!--", "<p ", "<b>", "<p><b>x", "</p>", '<a href="', "<div>", "<script>",
                                  "<", "<li><b>", "<p><div><span>", "<table><tr><td>", "&amp"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.time()
    page_text("<p>" + part * (500_000 // len(part)))
    assert time.time() - start < 15


def test_null_and_empty_pages(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>menu</nav>"), (4, "just text"), (4, "just text")],
                                 "page_id long, html string")
    found = rows.select("page_id", main_text(rows.html).alias("text")).collect()
    assert sorted(tuple(r) for r in found) == [(1, ""), (2, ""), (3, ""), (4, "just text"), (4, "just text")]
