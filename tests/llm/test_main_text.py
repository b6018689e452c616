"""Test main-text extraction on sample pages, unseen layouts and handwritten HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm import queries
from tallystar.llm.corpus import read_corpus_table
from tallystar.llm.web import main_text
from tallystar.llm.web.blocks import Page
from tallystar.llm.web.layouts import generate_synthetic_page, self_labelled
from tests.comparing import assert_rows_equal, physical_plan
from tests.invented import make_df
from tests.llm.made_up import random_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '<p> </p> <li> <td> <tr> <b> </b> <div </div> <svg> < > a "'.split()

# In these templates, {A}, {B} and {C} are the article text and {x} is boilerplate prose.
SAMPLE_PAGES = [
    """<div id="top-bar"><a href="/">Home</a> <a href="/n">News</a></div>
    <div id="cookie-law-info">{x} <button>OK</button></div>
    <div class="layout with-sidebar"><div class="col-8"><div class="blog-post">
    <h1>{A}</h1><p>{B}</p><div class="adsbygoogle">{x}</div><p>{C}</p></div>
    <div id="disqus_thread"><h3>2 comments</h3><div class="c"><p>{x} {x} {x}</p></div>
    <div class="c"><p>{x} {x}</p></div></div></div>
    <div class="col-4 right-rail"><p>{x}</p></div></div><div class="foot">© 2020 Us</div>""",
    """<header><h1>Site</h1><nav><a href="/">Home</a></nav></header><main><article>
    <header><h1>{A}</h1><p class="byline">By Someone</p></header><section><p>{B}</p></section>
    <aside><p>{x}</p></aside><section><ul><li>{C}</ul></section><footer>Filed under all</footer>
    </article><section id="comments"><article><p>{x} {x}</p></article>
    <form><label>Name</label><textarea>{x}</textarea></form></section></main>
    <footer>{x}</footer>""",
    """<table><tr><td><a href="/a">Start</a><br><a href="/b">About us</a></td>
    <td><h2>{A}</h2>{B}<br><br>{C}</td></tr>
    <tr><td colspan=2><small>© 1999 The Webmaster</small></td></tr></table>""",
    """<div class="x1"><ul><li><a href="/">One</a><li><a href="/">Two</a></ul></div>
    <div class="x2"><div class="x3"><h1>{A}</h1><p>{B}<p>{C}</div>
    <div class="x4"><h4>More</h4><p><a href="/">{x}</a></p></div>
    <div class="x5"><div class="x6"><b>kim</b><p>{x}</p></div><div class="x6"><b>lou</b><p>{x}</p>
    </div></div></div><div class="x7">© Us. <a href="/">Terms</a></div>""",
    """<form id="aspnetForm"><div role="navigation"><a href="/">Home</a></div>
    <div role="main"><h1>{A}</h1><div>{B}</div><div>{C}</div></div>
    <div role="complementary">{x}</div><div role="contentinfo">{x}</div></form>""",
    "<title>Plain</title><h1>{A}</h1><p>{B}</p><p>{C}</p>",
    "{A}<br>{B}<br>{C}",
]


@pytest.fixture(scope="module")
def model(spark, small_dir) -> main_text.BlockModel:
    return main_text.fit_without_annotations(
        read_corpus_table(spark, small_dir, "pages")
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp;amp; &#x1F600; &zz;",
            ["ab c d", "e &amp; 😀 &zz;"],
        ),
        ("<div>a<p>b</p>c</div>d</span></p>", ["a", "b", "c", "d"]),
        ('a<script>"</p>"</SCRIPT ><!-- <p>x --><style>p{}</style>b', ["ab"]),
        ('<p title="a > b">1 < 2 <![if x]>& 3<?x?></p>', ["1 < 2 & 3"]),
        ('a<p hidden>x</p><i style="display: none">x</i>b', ["a", "b"]),
        ("<svg/>a<noscript><p>x</noscript>", ["a"]),
        ("<b><p>a</b>b</p>c<wbr>d<!-- never closed <p>x", ["ab", "cd"]),
        ("&#" + "9" * 5000 + ";<a href='never closed", ["�"]),
    ],
)
def test_html_is_split_into_decoded_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extraction_handles_malformed_html(model, fragments):
    assert isinstance(model.main_texts(["".join(fragments)])[0], str)


def test_extracts_articles_from_sample_pages(spark, medium_dir, ask):
    expected = []
    for page_id, url, source in ask("FROM pages"):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    extracted_df = queries.page_main_texts(spark, medium_dir)
    assert_rows_equal(extracted_df, expected)
    assert "Exchange" not in physical_plan(extracted_df)


@pytest.mark.parametrize("page", SAMPLE_PAGES, ids=range(len(SAMPLE_PAGES)))
def test_extracts_articles_from_out_of_distribution_pages(model, page):
    article = {
        "A": random_text(6, 1),
        "B": random_text(70, 2) + ".",
        "C": random_text(40, 3) + ".",
    }
    source = page.format(**article, x=random_text(35, 4) + ".")
    assert model.main_texts([source]) == [" ".join(article.values())]


def _build_page_with_section(section_id: str) -> tuple[str, list[str], list[str]]:
    """Return (HTML, lead blocks, section blocks) for an article ending in the given section."""
    lead = [random_text(6, 1), random_text(70, 2) + ".", random_text(60, 3) + "."]
    section = [random_text(2, 4), random_text(40, 5) + ".", random_text(30, 6) + "."]
    template = """<nav><a href="/">Home</a></nav><article><h1>{}</h1><p>{}</p><p>{}</p>
    <section id="{}"><h2>{}</h2><p>{}</p><div class="ad">Buy it now.</div><p>{}</p></section>
    </article><footer>© Us</footer>"""
    return template.format(*lead, section_id, *section), lead, section


@pytest.mark.parametrize(
    "name", ["research", "discussion", "recommendations", "footnotes"]
)
def test_section_with_topic_id_is_retained(model, name):
    source, lead, section = _build_page_with_section(name)
    assert model.main_texts([source]) == [" ".join(lead + section)]


@pytest.mark.parametrize("name", ["comments", "newsletter", "sidebar"])
def test_section_with_boilerplate_id_is_removed(model, name):
    source, lead, _ = _build_page_with_section(name)
    assert model.main_texts([source]) == [" ".join(lead)]


def test_self_labelling_never_marks_article_section_as_boilerplate():
    source, lead, section = _build_page_with_section("research")
    assert self_labelled(source) == (source, lead + section)
    assert self_labelled(_build_page_with_section("discussion")[0]) is None


def test_most_unseen_layouts_are_extracted_exactly(model):
    unseen_pages = [
        generate_synthetic_page([random_text(300, n)], 10_000 + n) for n in range(300)
    ]
    sources, articles = zip(*unseen_pages, strict=True)
    texts = model.main_texts(sources)
    assert (
        sum(
            text == " ".join(blocks)
            for text, blocks in zip(texts, articles, strict=True)
        )
        > 270
    )


def test_extraction_handles_edge_case_pages(spark, model):
    long_text = random_text(100_000, 5)
    cases = [
        (1, "u", None, ""),
        (1, "u", None, ""),
        (None, None, "", ""),
        (2, "u", "<nav><a href='/'>Home</a></nav><footer>© Us</footer>", ""),
        (3, "u", "<article>" + "<div>" * 20_000 + f"<p>{long_text}", long_text),
    ]
    pages = make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases]).withColumn(
        "text", F.lit("other")
    )
    assert_rows_equal(
        main_text.extract_main_text(pages, model),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_crawl_returns_no_rows(spark):
    pages = make_df(spark, PAGES_SCHEMA, [])
    assert main_text.extract_main_text(
        pages, main_text.fit_without_annotations(pages, 60)
    ).isEmpty()
