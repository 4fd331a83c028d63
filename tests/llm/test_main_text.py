"""Tests for HTML block segmentation and the decision tree on unseen pages. All pages here are synthetic."""

import html
import re

import pytest

from farebox.llm import jobs
from farebox.llm.html_blocks import extract_text_blocks
from farebox.llm.main_text import (
    load_bundled_examples,
    extract_main_text,
    train_block_tree,
)
from tests.brute_force import read_table_rows
from tests.llm.made_up import generate_text, with_colliding_columns

MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"
FIRST = generate_text(1, 45)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 40)


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(load_bundled_examples(spark))

    def extract_texts(*pages):
        df = with_colliding_columns(
            spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
        )
        extracted = extract_main_text(df, tree)
        assert extracted.columns == [*df.columns, "text"]
        return [row.text for row in extracted.orderBy("page_id").collect()]

    return extract_texts


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a<b>b</b> \n c<br>d<p>e&amp;lt;&nbsp;&#x1D538;", ["ab c d", "e&lt; 𝔸"]),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT><!-- <p>c -->1 < 2<style>p{}",
            ["1 < 2"],
        ),
        (
            '<p title="a>b" class=it\'s>x</div></span><p hidden>y<p>z<a href="',
            ["x", "z"],
        ),
        ("<svg/>a<svg><text>b</text></svg><select><option>c</select>", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div><i>" * 50_000 + "deep" + "</u>" * 50_000 + "<a <" * 50_000, ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_link_density_is_fraction_of_words_in_links():
    assert extract_text_blocks("<p>see <a>the <b>full</b> list</a>")[0][:3] == (
        "see the full list",
        4,
        0.75,
    )


def test_extracts_main_text_with_and_without_semantic_markup(extract):
    body = f"<h1>A title</h1><p>{FIRST}</p><p>So it was.</p><p>{SECOND} <a href='/'>link</a></p>"
    boilerplate = f"<aside>{OTHER}</aside><div class='comments'><article>{OTHER}</article></div><form>{OTHER}</form>"
    pages = [
        f"<header>Site</header><nav>{MENU}</nav><article>{body}</article>{boilerplate}<footer>{OTHER}</footer>",
        f"<div id=cookie-banner>{OTHER}</div>{MENU}<div class='has-sidebar'><div>{body}</div>{boilerplate}</div>",
        f"<form><main>{body}{MENU}<div class='ad'>{OTHER}</div></main></form>",
        f"<div>Site name</div>{MENU}<div>{body}</div>{MENU}<div>All rights reserved</div>",
    ]
    assert extract(*pages) == [f"A title {FIRST} So it was. {SECOND} link"] * len(pages)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    texts = {
        (row["page_id"], row["url"]): extract_article(row["html"])
        for row in read_table_rows(sample_dir, "pages")
    }
    expected = [(*page, text, len(text)) for page, text in texts.items()]
    assert sorted(jobs.extract_page_texts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_null_empty_duplicate_and_very_long_pages(extract):
    long_page = "<article>" + f"<p>{FIRST}" * 20_000
    assert extract(None, "", MENU, long_page, long_page) == [
        "",
        "",
        "",
        *[" ".join([FIRST] * 20_000)] * 2,
    ]
    assert extract() == []
