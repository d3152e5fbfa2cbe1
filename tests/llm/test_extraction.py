"""Tests for main-text extraction. All pages and reader comments in this file are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import prose
from tests.support import create_df, read_source, rows
from tiffinhouse.llm.corpus import read_table
from tiffinhouse.llm.crf import LinearChain
from tiffinhouse.llm.extraction import MainTextExtractor
from tiffinhouse.llm.html_blocks import extract_leaf_blocks
from tiffinhouse.llm.page_layouts import generate_synthetic_pages

# Layout placeholders: `+N` expands to N words of article text and `-N` to N words of boilerplate.
LINK_LIST_HTML = "<ul><li><a href=a>-1</a><li><a href=b>-2</a><li><a href=c>-1</a></ul>"
LAYOUTS = {
    "semantic": f"""
        <header><h1><a href=/>-2</a></h1><p>-9</p><nav>{LINK_LIST_HTML}</nav></header><main><article>
        <h1>+6</h1><p>+40<p>+3<aside><p>-35</p></aside><h2>+4</h2><p>+60</p><h4>+2</h4><p>+9</p>
        <div class="ad-slot">-20</div><ul><li>+5<li>+9</ul><blockquote>+20</blockquote><p>+1</p>
        <footer>-8</footer></article><section id="comments"><h3>-1</h3>
        <article><p>-50</p></article><article><p>-30</p></article></section></main>
        <footer><p>-25</p></footer>""",
    "classes": f"""
        <div class="cookieBanner"><p>-30</p></div><div id="page" class="has-sidebar">
        <div class="site-header">-3{LINK_LIST_HTML}</div><div id="content"><div class="post"><h1>+5</h1>
        <div class="entry-content"><p>+50</p><p>+25</p><div class="share-bar">-2 <a>-1</a></div>
        <p>+8</p></div></div><ol class="comment-list"><li><div class="comment-content"><p>-80</p>
        </div><li><div class="comment-content"><p>-90</p></div></ol>
        <form><p>-12</p><textarea>-5</textarea></form></div>
        <div id="sidebar"><h3>-2</h3><p>-45</p></div></div><div id="footer">-12</div>""",
    "anonymous": f"""
        <div class="x1">{LINK_LIST_HTML}</div><div class="x2"><div class="x3"><h1>+7</h1><div>+45</div>
        <div>+70</div><div>+4</div><div>+55</div></div><div class="x4"><h3>-2</h3>{LINK_LIST_HTML}</div>
        <div class="x5"><div><a>-1</a><p>-20</p></div><div><a>-1</a><p>-25</p></div></div></div>
        <div class="x6">&copy; -8</div>""",
    "table": f"""
        <table><tr><td>{LINK_LIST_HTML}<td><h1>+5</h1><p>+60<p>+35<p>+50<td><b>-2</b>{LINK_LIST_HTML}</table>
        <p>&copy; -6""",
    "within_a_form": f"""
        <form id="all"><div role="navigation">{LINK_LIST_HTML}</div><div role="main"><h1>+4</h1><p>+30</p>
        <p hidden>-30</p><p>+40</p></div><div role="contentinfo">-10</div></form>""",
    "no_first_level_heading": f"""
        <div class="layout sidebar-right"><div class="top">{LINK_LIST_HTML}</div><div class="story">
        <h2>+6</h2><p>+50</p><p>+40</p><p>+4</p></div></div><div class="bottom">-9</div>""",
    "one_long_block": """
        <div id="top"><a>-1</a> | <a>-1</a></div><div id="c"><h2>+5</h2><div class="t">+200</div>
        </div><div class="z">-12</div>""",
    "longer_unnamed_comments": f"""
        <div class="a">{LINK_LIST_HTML}</div><div class="b"><h1>+5</h1><p>+30</p><p>+25</p></div>
        <div class="c"><h3>-2</h3><div class="d"><b>-1</b><p>-60</p></div>
        <div class="d"><b>-1</b><p>-70</p></div><div class="d"><b>-1</b><p>-50</p></div></div>""",
    "no_article": f'<nav>{LINK_LIST_HTML}</nav><div class="cookie">-20</div><footer>-12</footer>',
    "bare_text": "+30",
    "tiny": f"<nav>{LINK_LIST_HTML}</nav><div class=ad>-14</div><article><h1>+1</h1><p><b>+1<br></article>",
}


@pytest.fixture(scope="module")
def extractor(spark, data_dir) -> MainTextExtractor:
    pages = read_table(spark, str(data_dir / "sf0.001"), "pages")
    return MainTextExtractor.fit(generate_synthetic_pages(pages))


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in extract_leaf_blocks(page)]


def test_extracts_exact_article_text_from_unseen_pages(extractor, data_dir):
    pages = [row["html"] for row in read_source(data_dir / "sf0.1", "pages")]
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    expected = [
        html.unescape(re.sub("<[^>]*>", " ", article)).split() for article in articles
    ]
    assert [
        " ".join(blocks).split() for blocks in extractor.main_blocks(pages)
    ] == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    expected_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        text = prose(match.start(), int(match[2])) + "." * (int(match[2]) > 7)
        expected_blocks.extend([text] * (match[1] == "+"))
        return text

    page = re.sub(r"([+-])(\d+)", fill_placeholder, LAYOUTS[layout])
    assert extractor.main_blocks([page]) == [expected_blocks]


def test_block_extraction_decodes_entities_and_strips_markup():
    page = """<title>t</title><script>let p = "</p>";</script><style>p{}</style><!-- <p>c</p> -->
        <p> A&amp;B &lt;i&gt;\n&#233;&#x1F35C;&nbsp;un<b>bro</b>ken<br>line
        <p style="display: none">hidden
        <div>before<p>inner</p>after</div><select><option>o</select>1 < 2 &"""
    first_block = "A&B <i> é\U0001f35c unbroken line"
    assert extract_block_texts(page) == [
        first_block,
        "before",
        "inner",
        "after",
        "1 < 2 &",
    ]


def test_malformed_html_does_not_raise(extractor):
    fragments = "< > </ <! <![ ]]> <!-- --> <? <p <div <a <li> <td> <h1> </p> </a> <svg <b>".split()
    fragments += [
        "<script>",
        " class=ad",
        " hidden",
        "&#",
        "&#xD800;",
        "x ",
        *'="/&\x00',
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5000)]
    pages += [
        "<p>&#" + "9" * 5000 + ";</p>",
        "<div><b>" * 50_000 + "deep",
        "<p>x" * 20_000,
    ]
    assert len(extractor.main_blocks(pages)) == len(pages)


def test_extract_handles_edge_case_rows_and_preserves_columns(spark, extractor):
    long_text = prose(1, 200_000)
    page = f"<nav><a>menu</a></nav><article><h1>Title</h1><p>{long_text}</article>"
    page_rows = [
        (1, None),
        (2, ""),
        (3, "<script>x</script>"),
        (4, page),
        (4, page),
        (None, page),
    ]
    pages = create_df(spark, "page_id bigint, html string", page_rows).withColumn(
        "text", F.lit(1)
    )
    expected_text = f"Title {long_text}"
    assert rows(extractor.extract(pages), "page_id", "text") == [
        *[(None, expected_text), (1, ""), (2, ""), (3, "")],
        *[(4, expected_text)] * 2,
    ]
    empty_df = pages.limit(0)
    assert (
        MainTextExtractor.fit(generate_synthetic_pages(empty_df))
        .extract(empty_df)
        .collect()
        == []
    )


def test_learns_main_text_from_custom_labels(spark):
    labelled = [
        (f"<p>{prose(n, 20)}</p><aside>note {n}</aside>", f"note {n}")
        for n in range(30)
    ]
    extractor = MainTextExtractor.fit(
        create_df(spark, "html string, main_text string", labelled)
    )
    assert extractor.main_blocks([f"<p>{prose(77, 20)}</p><aside>my note</aside>"]) == [
        ["my note"]
    ]


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5])
    crf = LinearChain(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(9, 4))
    labels = rng.integers(3, size=9)

    def count_features(seq_features: np.ndarray, path) -> np.ndarray:
        one_hot = np.eye(3)[list(path)]
        return np.concatenate((seq_features.T @ one_hot, one_hot[:-1].T @ one_hot[1:]))

    weights = np.concatenate((crf.emissions, crf.transitions))
    best_labels = []
    gradient = 0
    for seq_features, seq_labels in zip(
        *(np.split(x, np.cumsum(lengths)[:-1]) for x in (features, labels))
    ):
        paths = list(itertools.product(range(3), repeat=len(seq_features)))
        potentials = np.exp(
            [(count_features(seq_features, path) * weights).sum() for path in paths]
        )
        best_labels += paths[potentials.argmax()]
        expected_counts = (
            sum(
                count_features(seq_features, path) * p
                for path, p in zip(paths, potentials)
            )
            / potentials.sum()
        )
        gradient += expected_counts - count_features(seq_features, seq_labels)
    assert crf.decode(features, lengths).tolist() == best_labels
    assert np.concatenate(crf.gradient(features, labels, lengths)) == pytest.approx(
        gradient
    )
