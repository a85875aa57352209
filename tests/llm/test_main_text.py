import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries
from playlake.llm.__main__ import main
from playlake.llm.main_text import extract_main_text, extract_page_text
from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import get_executed_plan, random_text

# All pages, including their ads and reader comments, are synthetic test data.
RNG = random.Random(1)
ONE, TWO, THREE, FOUR = (random_text(RNG, count) for count in (60, 45, 70, 30))
ARTICLE = f"Headline {ONE} {TWO} {THREE} {FOUR}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COOKIE_NOTICE = "We store a few details about your visit, and by reading on you agree."
READER_COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{random_text(RNG, 25)}</p><a href="#">Reply</a></div>'
    for _ in range(3)
)
LONG_PARAGRAPHS = "".join(f"<p>{random_text(RNG, 200)}</p>" for _ in range(5))
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p><p>{FOUR}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Headline</h1></header>
        <p>{ONE}<aside>{COOKIE_NOTICE}</aside><p>{TWO}<div class="ad-slot">Buy</div><p>{THREE}<p>{FOUR}</article>
        <section id="comments"><article>{LONG_PARAGRAPHS}</article></section></main><footer>{COOKIE_NOTICE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieBanner">{COOKIE_NOTICE}</div><div class="post"><h1>Headline</h1>
        <div class="entry">{PARAGRAPHS}</div></div><div class="sidebar">{LONG_PARAGRAPHS}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>{COOKIE_NOTICE}</div><div><div><h1>Headline</h1>{PARAGRAPHS}<div>{LINKS}</div></div>
        <div><h3>Readers write</h3>{READER_COMMENTS}</div><div><h3>More</h3>{LINKS}</div></div><div>{COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>Headline</b><br>{ONE}<br><br>{TWO}<br>{THREE}<br>{FOUR}<td>{COOKIE_NOTICE}
        <tr><td><a href="/">Home</a></table>""",
    "split": f"""<div>{LINKS}</div><div><h1>Headline</h1>
        <div class="x1"><p>{ONE}<p>{TWO}</div><div class="x2">Buy now</div>
        <div class="x1"><p>{THREE}</div><div class="x1"><p>{FOUR}</div></div><div>{COOKIE_NOTICE}</div>""",
    "sections": f"""<div>{LINKS}</div><article><h1>Headline</h1><section><p>{ONE}<p>{TWO}<p>{THREE}</section>
        <ul><li>{FOUR}</ul></article><article><h2><a href="/next">Next</a></h2><p>{COOKIE_NOTICE}</article>""",
    "quotation": f"""<div>{LINKS}</div><div><h2>Headline</h2><blockquote><p>{ONE}<p>{TWO}<p>{THREE}</blockquote>
        <p>{FOUR}</div>""",
    "wrapped in a form": f"""<form><div class="menu">{LINKS}</div><div><h1>Headline</h1>{PARAGRAPHS}
        <p hidden>{COOKIE_NOTICE}</p><button>Send</button></div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Title</title><script>if (a < b) x = '</p>'</script><style>p{}</style>"
    assert extract_page_text(f"{head}<BODY>{LAYOUTS[layout]}") == ARTICLE


def test_prefers_short_article_over_longer_boilerplate():
    page = f"<div>{LINKS}</div><div><h1>Headline</h1><p>{FOUR}</div><div><p>{TWO}</div><div id=sidebar2>{LONG_PARAGRAPHS}</div>"
    assert extract_page_text(page) == f"Headline {FOUR}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A&amp;B &lt;i&gt; &#233;&#xe9; &amp;amp;\n\t x&nbsp;y</p>",
            "A&B <i> éé &amp; x y",
        ),
        (
            '<p>un<b>bro</b><!-- <p>no -->ken<br>line <a title="a>b" href=/x/>link</a>, 1<2',
            "unbroken line link, 1<2",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>x", "x"),
        ("<p>cut off <a hre", "cut off"),
        ("<p>kept<script>never closed", "kept"),
        (f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: repr(value[:12]),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


TAGS = "p div a li td tr h1 b article main nav form script".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<a href>",
    "<",
    ">",
    '="',
    "<!--",
    "&",
    " ",
    "word",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
@settings(deadline=None, database=None, max_examples=500)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(RNG, 20) for _ in range(5000)]
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        *[(2, "<p>twice", "old")] * 2,
        (3, "<p>".join(paragraphs), "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, "twice"),
        (2, "twice"),
        (3, " ".join(paragraphs)),
    ]
    assert_rows_equal(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_article_text(page):
    article_html = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
    )
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_extracts_sample_articles_by_text_density_alone(small_dir):
    pages = [page for (page,) in fetch_rows(small_dir, "SELECT html FROM pages")]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        extract_page_text(stripped) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.95 * len(pages)


def test_job_extracts_sample_articles(spark, odd_dir):
    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in fetch_rows(odd_dir, "FROM pages")
    ]
    texts_df = queries.page_texts(spark, odd_dir)
    assert get_executed_plan(texts_df).count("extract(") == 1
    assert_rows_equal(texts_df, [(*row, len(row[2])) for row in expected])


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    main(["page_texts", "--tables", tiny_dir, "--output", str(tmp_path / "texts")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "texts")), queries.page_texts(spark, tiny_dir)
    )
