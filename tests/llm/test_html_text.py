"""Main text of web pages of common shapes; all pages are made up for the tests."""

import pytest

from skyfold.llm.html_text import extract_text, main_text, named_furniture

SHORT = "This paragraph has enough words to look like the text of an article, as most of them do."
LONGER = " ".join([SHORT] * 3)
MENU = "<a href='/'>Home</a><a href='/news'>News</a><a href='/about'>About us</a>"

PAGES = {
    "comments after an article": (
        f"<article><p>{SHORT}</p><p>{SHORT}</p></article><div class='post-comments'><p>{LONGER} First!</p></div>",
        f"{SHORT} {SHORT}"),
    "long comments in a section": (
        f"<article><p>{SHORT}</p></article><section class='comment-body'><p>{LONGER}</p><p>{LONGER}</p></section>", SHORT),
    "comments without a name": (
        f"<article><p>{SHORT}</p><p>{SHORT}</p></article><div><p>{LONGER} First!</p></div>", f"{SHORT} {SHORT}"),
    "two parts of one content": (
        f"<div class='content'><div><p>{SHORT}</p></div><div><p>{LONGER}</p></div></div>", f"{SHORT} {LONGER}"),
    "two sections without an article": (
        f"<section><p>{SHORT}</p></section><section><p>{LONGER}</p></section>", f"{SHORT} {LONGER}"),
    "menu and rights beside the text": (
        f"<div>{MENU}</div><h1>Headline</h1><p>{SHORT}</p><p>{LONGER}</p><p>© 2026 Example</p>",
        f"Headline {SHORT} {LONGER}"),
    "list of links before the text": (
        f"<ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul><h1>Headline</h1><p>{SHORT}</p>",
        f"Headline {SHORT}"),
    "advert in an article": (
        f"<article><p>{SHORT}</p><div class='story-ad'>Buy this now</div><p>{SHORT}</p></article>", f"{SHORT} {SHORT}"),
    "headline in a box of its own": (
        f"<div>{MENU}</div><div><div><h1>Headline</h1></div><div><p>{LONGER}</p><p>{LONGER}</p></div></div>",
        f"Headline {LONGER} {LONGER}"),
    "site name before the text": (
        f"<div>Example</div><div><p>{LONGER}</p><p>{LONGER}</p></div>", f"{LONGER} {LONGER}"),
    "links within the text": (
        f"<p>{SHORT}</p><p><a href='/x'>{SHORT}</a></p><p>{SHORT} <a href='/y'>More</a></p>",
        f"{SHORT} {SHORT} {SHORT} More"),
    "page that says it has a sidebar": (
        f"<div class='page has-sidebar'><p>{SHORT}</p></div><div class='sidebar'><p>{LONGER}</p></div>", SHORT),
}


@pytest.mark.parametrize("shape", PAGES)
def test_text_of_common_pages(shape):
    body, text = PAGES[shape]
    assert main_text(f"<html><head><title>T</title></head><body>{body}</body></html>") == text


@pytest.mark.parametrize("names, furniture", [
    ("post-comments", True), ("comment-text", True), ("story-ad", True), ("main-menu", True), ("sidebar left", True),
    ("has-sidebar", False), ("no-sidebar wide", False), ("article promoted", False), ("post content", False), ("", False),
    ("adventure", False)])
def test_names_of_furniture(names, furniture):
    assert named_furniture(names) == furniture


def test_extracts_every_row(spark):
    rows = [(n, f"http://a/{n}", f"<body>{body}</body>") for n, (body, _) in enumerate(PAGES.values())]
    rows += [(90, None, None), (91, "u", ""), (1, "again", rows[1][2]), (92, "long", f"<p>{LONGER * 3000}</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "0 AS text", "1 AS n_chars")
    found = {(r["page_id"], r["url"]): r["text"] for r in extract_text(pages.repartition(3)).collect()}
    texts = [text for _, text in PAGES.values()]
    assert found == {(n, f"http://a/{n}"): text for n, text in enumerate(texts)} | {
        (90, None): "", (91, "u"): "", (1, "again"): texts[1], (92, "long"): LONGER * 3000}
    assert extract_text(pages.limit(0)).count() == 0
