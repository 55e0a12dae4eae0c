import html
import random
import re

from ranksmith.llm.html_extraction import extract_main_text
from ranksmith.llm.html_markup import tokenize_html
from ranksmith.llm.html_outline import build_outline
from ranksmith.llm.queries import main_texts
from ranksmith.llm.tables import read_table
from tests.llm.support import (
    collect_records,
    read_table_records,
    add_conflicting_columns,
)
from tests.support import collect_as_dict, frame, get_physical_plan

# All pages are synthetic test data.
PAGES_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The ferry left at dawn, as it always had, and the gulls followed it out. Nobody on the quay waved."
SECOND_PARAGRAPH = "By noon, the fog had lifted; the island, low and green, lay ahead. The crew, tired, said little."
BODY_HTML = f"<h1>Crossing</h1><p>{FIRST_PARAGRAPH}</p><h2>Noon</h2><ul><li>Rope<li>Salt</ul><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Crossing {FIRST_PARAGRAPH} Noon Rope Salt {SECOND_PARAGRAPH} End."
MENU_HTML = "<ul>" + "<li><a href='/x'>Home, news and more</a></li>" * 30 + "</ul>"
COMMENTS_HTML = f"<p>Great post, thanks! {FIRST_PARAGRAPH[::-1]}</p>" * 8


def extract_page_texts(spark, pages):
    texts = collect_as_dict(
        extract_main_text(frame(spark, PAGES_SCHEMA, enumerate(pages))).select(
            "page_id", "text"
        )
    )
    return [texts[page_id] for page_id in range(len(pages))]


def test_extracts_article_across_layouts(spark):
    layouts = [
        f"<header><h1>Site</h1></header>{MENU_HTML}<main><article>{BODY_HTML}</article><aside>{COMMENTS_HTML}</aside></main>",
        f"<article>{BODY_HTML}<div class=share-bar>Share it.</div><section id=readerComments>{COMMENTS_HTML}</section></article>",
        f"<div class=cookie>{COMMENTS_HTML}</div><div class='post has-comments'>{BODY_HTML}</div><form><p>Join, now.</p></form>",
        f"<div class=a1>{MENU_HTML}</div><div class=b2>{BODY_HTML}</div><div class=c3><p>All rights reserved, 2020.</p></div>",
        f"<div>{MENU_HTML}</div><div><p>We use cookies.</p></div><div>{BODY_HTML}</div><div><p>Buy now, pay later.</p></div>",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td><p>About us.</p></table>",
        f"<form id=page><div class=sidebar>Links.</div><div class=story>{BODY_HTML}</div></form>",
        f"<nav><a href=/>Home</a><article>{BODY_HTML}",
        f"<div class=x><h1>Crossing</h1><div class=y>{BODY_HTML.partition('</h1>')[2]}</div></div><p>Imprint</p>",
        f"<head><title>Tab</title><script>end='</p>'</script><style>p{{}}</style>{BODY_HTML}<p hidden>No.</p><!-- no -->",
    ]
    assert extract_page_texts(spark, layouts) == [ARTICLE_TEXT] * len(layouts)


def test_decodes_entities_and_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu, nothing else.</nav><article></article>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<p> a&amp;b\n\t&lt;i&gt; &#x1F600; un<b>bro</b>ken<br>next</p>": "a&b <i> 😀 unbroken next",
        f"\ufeff<p>&#{'9' * 5000};<![odd]>!": "\ufffd!",
        "</div></p><p>stray</b> ends</span>": "stray ends",
        "<div class=a><p>Tie one.</p></div><div class=b><p>Tie two.</p></div>": "Tie one. Tie two.",
        "<div>" * 20_000 + "deep": "deep",
        "<p>Many words." * 30_000: " ".join(["Many words."] * 30_000),
    }
    assert extract_page_texts(spark, list(cases)) == list(cases.values())


def test_preserves_input_rows_and_columns(spark):
    pages = add_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(None, "<p>é😀")] * 2), "text", "paths"
    )
    assert [
        (row["text"], row["n_chars"], row["paths"])
        for row in collect_records(extract_main_text(pages))
    ] == [("é😀", 2, "own")] * 2
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).count() == 0


def test_query_extracts_all_articles_and_ratio_only_mode_extracts_most(
    spark, corpus_dir
):
    def extract_article(page):
        inner_html = re.search(r"(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_table_records(corpus_dir, "pages")
    }
    result = main_texts(spark, corpus_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert collect_as_dict(result.select("page_id", "text")) == expected
    ratio_only_rows = collect_records(
        extract_main_text(read_table(spark, corpus_dir, "pages"), trust_markup=False)
    )
    assert sum(
        row["text"] == expected[row["page_id"]] for row in ratio_only_rows
    ) >= 0.95 * len(expected)


def test_outline_keeps_blocks_in_scope_for_random_markup():
    rng = random.Random(1)
    fragments = """<p> </p> <div> </div> <article> </article> <h1> <li> <td> <tr> <a> </a> <![ <! <? <!-- --> &# & word.
        <script> </script> <nav> <br/> <p/> < > " </ </> <main> <form>""".split()
    for _ in range(5000):
        paths = build_outline("".join(rng.choices(fragments, k=rng.randrange(25))))
        block_paths = [
            (position, path) for path in paths for position, _ in path["blocks"]
        ]
        assert sorted(position for position, _ in block_paths) == list(
            range(len(block_paths))
        )
        assert all(
            path["scope_start"] <= position < path["scope_end"]
            for position, path in block_paths
        )


def test_tokenizer_distinguishes_tags_from_text():
    page = """<!DOCTYPE html><P Class='a>b' id = c hidden>1 < 2<!-- <p> --><svg/><a href=/>"""
    page += (
        """<script>if (a<b) end="</p>"</SCRIPT >&lt;<i title="never closed>kept<b cut"""
    )
    assert list(tokenize_html(page)) == [
        ("start", "p", {"class": "a>b", "id": "c", "hidden": ""}),
        ("text", "1 < 2", {}),
        ("start", "svg", {}),
        ("end", "svg", {}),
        ("start", "a", {"href": "/"}),
        ("start", "script", {}),
        ("end", "script", {}),
        ("text", "<", {}),
        ("start", "i", {"title": '"never', "closed": ""}),
        ("text", "kept", {}),
        ("start", "b", {"cut": ""}),
    ]


def test_unclosed_markup_and_many_paths_take_linear_time(spark):
    unclosed = [
        f"<p>{FIRST_PARAGRAPH}</p>{markup * 200_000}"
        for markup in ("<a ", "<!--", "</", "<?", "<a b='")
    ]
    many_paths = f"<div><p>{FIRST_PARAGRAPH}</p></div><div><p>x</p></div>" * 15_000
    assert extract_page_texts(spark, [*unclosed, many_paths]) == [
        *[FIRST_PARAGRAPH] * len(unclosed),
        " ".join([FIRST_PARAGRAPH] * 15_000),
    ]
