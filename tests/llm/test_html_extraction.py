"""Tests for HTML text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted
from wardlens.llm import jobs
from wardlens.llm.html.boosting import BoostedTrees
from wardlens.llm.html.dom import Forest
from wardlens.llm.html.extraction import (
    decode,
    default_model,
    extract_main_text,
    extract_page_texts,
)
from wardlens.llm.html.features import Tree
from wardlens.llm.html.layouts import generate_example_pages
from wardlens.operators.frames import create_small_df

BLOCKS = [
    "The ferry returns",
    "After two winters in dry dock, the island ferry sailed again on Monday, to loud applause.",
    "It was late.",
    "The harbour master said that the timetable would settle within a week, weather permitting.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COMMENT_HTML = "<p>I took this ferry for years, and I never once saw it leave on time, not once.</p>"

LAYOUTS = [
    f"<header><h2>Gazette</h2><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Replies</h2>{COMMENT_HTML * 9}</section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
    f"<div class='cookie-banner'>{COMMENT_HTML}</div><div id=topMenu>{NAV_LINKS_HTML}</div>"
    f"<div class='wrap has-sidebar'><div class='post-content'>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{COMMENT_HTML}</div><form>{COMMENT_HTML}<input></form></div>"
    f"<div class=sidebar>{COMMENT_HTML}{NAV_LINKS_HTML}</div></div><div class=footer>All rights reserved.</div>",
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div></div>"
    f"<div class=x4>Gazette 2020 {NAV_LINKS_HTML}</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table><div><a href=/>Imprint</a></div>",
    f"<article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside><div class=comments>{COMMENT_HTML * 3}</div></article>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{COMMENT_HTML}</footer>",
    ARTICLE_HTML,
    f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open tag-menu'><h1>{BLOCKS[0]}</h1>"
    f"<div class='entry-content has-ads'>{ARTICLE_HTML.partition('</h1>')[2]}</div></article>",
    f"<div id=topnav>{NAV_LINKS_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>{COMMENT_HTML}</div>"
    f"<div id=usercomments>{COMMENT_HTML * 3}</div></div><div id=cookiebar>{COMMENT_HTML}</div>",
    f"<article>{ARTICLE_HTML}<span class=sponsored>Sail for less, all winter long.</span></article>",
    f"<nav>{NAV_LINKS_HTML}</nav><div class='story'>"
    + ARTICLE_HTML.replace(
        "</p>", f"</p></div><div class=ad>{COMMENT_HTML}</div><div class=story>", 1
    ),
    f"<article>{ARTICLE_HTML}<section><h2>Replies</h2><article>{COMMENT_HTML}</article></section></article>",
]


def extract_text_blocks(page):
    return [text for text in Forest.of([page]).texts if text]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>bo</b>ld\n\t move</p><P>next<br>line",
            ["a bold move", "next", "line"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy &bogus;",
            ["<p> &amp; é😀 © &bogus;"],
        ),
        (
            "<script>if (a<b) x='</p>'</script>a<!-- <p>b -->c<style>p{}</STYLE >d",
            ["acd"],
        ),
        ("<p title='a > b' x=\"<p>\">1 < 2 <3</p><!doctype x><?pi?>", ["1 < 2 <3"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<svg/>f<button>g</button>", ["aef"]),
        (
            "<div style='display: none'><p>a</div>b</span></div><select><option>c</select>",
            ["b"],
        ),
        ("<div>a<p>b</p>c</div><p>cut off <a href='", ["a", "b", "c", "cut off"]),
        ("a<script>never closed<p>b", ["a"]),
        ("&#" + "9" * 5000 + "; &#0000000000065;", ["� A"]),
    ],
)
def test_extracts_blocks_from_malformed_and_edge_case_markup(page, blocks):
    assert extract_text_blocks(page) == blocks


@pytest.mark.parametrize(
    "page, names",
    [
        (" <span class=ad>Sail <b>now</b></span> ", "ad"),
        ("<i class=icon></i><span class=ad>Sail now</span>", "ad"),
        ("<span class=ad>Sail</span> now", ""),
        ("Sail <span class=ad>now</span>", ""),
    ],
)
def test_block_inherits_inline_class_only_when_fully_enclosed(page, names):
    forest = Forest.of([page])
    assert (forest.texts[-1], forest.names[-1]) == ("Sail now", names)


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_handwritten_layouts(page):
    assert extract_page_texts([page], default_model()) == ["\n".join(BLOCKS)]


def test_held_out_layouts():
    pages, expected = zip(*generate_example_pages(400, seed=1))
    actual = extract_page_texts(list(pages), default_model())
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        > 0.93
    )


def test_boosting_learns_feature_interaction():
    inputs = np.random.default_rng(0).integers(0, 4, (5, 4000)).astype(np.float32)
    labels = (inputs[0] > 1) ^ (inputs[3] > 0)
    model = BoostedTrees.fit(inputs[:, :3000], labels[:3000], trees=20, depth=3)
    assert ((model.log_odds(inputs[:, 3000:]) > 0) == labels[3000:]).all()


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_mask_without_orphan_nodes(seed):
    tree = Tree(Forest.of(["<div>a<p>b</p><div><p>c</div></div><p>d"]))
    log_odds = np.random.default_rng(seed).normal(0.3, 1, len(tree.parent))
    masks = map(np.array, product([False, True], repeat=len(log_odds)))
    valid_masks = [mask for mask in masks if not (mask & ~mask[tree.parent]).any()]
    assert (
        decode(tree, log_odds)
        == max(valid_masks, key=lambda mask: log_odds[mask].sum())
    ).all()


def test_edge_case_rows(spark):
    article_text = "\n".join(BLOCKS)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("<div>" * 20_000, ""),
        (LAYOUTS[0], article_text),
        (LAYOUTS[0], article_text),
        (
            f"<article>{ARTICLE_HTML}{'<p>😀 Again, on.' * 20_000}",
            article_text + "\n😀 Again, on." * 20_000,
        ),
    ]
    rows = [(index // 2 or None, None, page) for index, (page, _) in enumerate(cases)]
    pages = create_small_df(spark, rows, "page_id long, url string, html string")
    pages = with_conflicting_columns(pages).selectExpr("*", "1 AS text", "2 AS n_chars")
    expected = [
        (index // 2 or None, None, text, len(text))
        for index, (_, text) in enumerate(cases)
    ]
    assert collect_sorted(extract_main_text(pages)) == sorted(expected, key=repr)
    assert extract_main_text(pages.limit(0), carry=[]).collect() == []


def test_job_extracts_article_from_each_page(spark, sample_tables):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = spark.read.parquet(f"{sample_tables}/pages.parquet").collect()
    actual = {
        row.page_id: row.text for row in jobs.page_texts(spark, sample_tables).collect()
    }
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}
