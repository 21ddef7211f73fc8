"""Tests for main-content extraction across HTML layouts. Pages and comments are synthetic."""

import random
import re
from html import unescape

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, read_table_rows, with_conflicting_columns
from topicloom.llm import queries
from topicloom.llm.html_blocks import parse_page
from topicloom.llm.html_extraction import extract_main_text, select_content

GENERATOR = random.Random(17)


def random_sentences(count):
    return " ".join(
        f"{random_text(GENERATOR, 5)}, {random_text(GENERATOR, 6)}."
        for _ in range(count)
    )


PARAGRAPHS = [random_sentences(4), "Yes", random_sentences(3), random_sentences(5)]
PLAIN_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
RICH_HTML = (
    f"<p>{PARAGRAPHS[0]}<h2>Part two</h2><p>{PARAGRAPHS[2]}<ul><li>one<li>two <a href=x>too</a></ul>"
    "<blockquote><p>So they said</p></blockquote><table><tr><th>a<td>1<tr><td>b</table>"
    f"<pre>x  =\n1</pre><div class='inline-ad'>{random_sentences(3)}</div><p>{PARAGRAPHS[3]}</p>"
    "<ul><li><a href=a>Another story, with a long title.</a><li><a href=b>And one more.</a></ul>"
)
RICH_BLOCKS = [
    PARAGRAPHS[0],
    "Part two",
    PARAGRAPHS[2],
    "one",
    "two too",
    "So they said",
]
RICH_BLOCKS += ["a", "1", "b", "x = 1", PARAGRAPHS[3]]
LINKS = "".join(f"<li><a href='/{n}'>{random_sentences(1)}</a></li>" for n in range(12))
COMMENTS = "".join(
    f"<div class=k><div>user{n}</div><p>{random_sentences(4)}</p></div>"
    for n in range(9)
)
NOTE = random_sentences(2)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header>BODY<footer>{NOTE}</footer></article><section id=comments>
        <article><p>{random_sentences(40)}</article></section></main><aside><p>{random_sentences(30)}</aside>
        <form><label>{NOTE}</label><input><button>Send</button></form><footer>{NOTE}</footer>""",
    "named": f"""<body class="has-sidebar"><div id=cookieNotice>{NOTE}</div><div class=post>
        <h1>Title</h1><div class=entry>BODY</div></div><div class=comment-list>{COMMENTS}</div>
        <div role=complementary><p>{random_sentences(30)}</p></div>""",
    "unnamed": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>{NOTE}</div><div class=c>
        <div class=d><h1>Title</h1>BODY</div><div class=e><h3>9 answers</h3>{COMMENTS}</div></div>
        <div class=f><p>{NOTE}</p><ul>{LINKS}</ul></div><div class=g><p>{NOTE}</p></div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div><p>{NOTE}</p></div><div><h1>Title</h1>BODY</div>
        <div>{COMMENTS.replace(" class=k", "")}</div><div><p>{NOTE}</p></div>""",
    "numbered": f"""<div class=c1><p>{NOTE}</p></div><div class=c2><h1>Title</h1>BODY</div>
        <div class=c3><p>{NOTE}</p></div>""",
    "flat": f"<ul class=m>{LINKS}</ul><div>{NOTE}</div><h1>Title</h1>BODY<div>{NOTE}</div>",
    "table": f"""<table><tr><td colspan=2>{NOTE}<tr><td><ul>{LINKS}</ul><td><h1>Title</h1>BODY
        <tr><td>{NOTE}</table>""",
    "one form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1>BODY</div><div id=foot>{NOTE}</div></form>",
    "comments inside": f"<article><h1>Title</h1>BODY<div>{COMMENTS}</div></article>",
}


def extract_blocks(html):
    return select_content(parse_page(html))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "body, expected",
    [(PLAIN_HTML, PARAGRAPHS), (RICH_HTML, RICH_BLOCKS)],
    ids=["plain", "rich"],
)
def test_extracts_only_article_content(layout, body, expected):
    assert extract_blocks(LAYOUTS[layout].replace("BODY", body)) == ["Title", *expected]


@pytest.mark.parametrize("layout", ["semantic", "named", "unnamed", "table"])
@pytest.mark.parametrize(
    "wrapping",
    ["<div>{}</div>", "<section><p>{}</p></section>", "{}<br><br>", "<p><b>{}<br>"],
)
def test_extracts_paragraphs_with_alternative_markup(layout, wrapping):
    body = "".join(wrapping.format(text) for text in PARAGRAPHS)
    actual = extract_blocks(LAYOUTS[layout].replace("BODY", body))
    assert " ".join(actual) == " ".join(["Title", *PARAGRAPHS])


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = """<!DOCTYPE html><title>No</title><style>p{}</style><script>a="</p><p>no"</script>
        <P title="a>b">Caf&eacute; &amp;lt;\n\t&#x1F30B;&nbsp;un<i>bro</i>ken<br>line <!-- <p>no -->
        <span hidden>no</span><svg><text>no</text></svg><![if x]>1 < 2<p style="display: none">no
        <p>Last."""
    assert extract_blocks(html) == ["Café &lt; 🌋 unbroken line 1 < 2", "Last."]


def test_unclosed_divs_keep_all_blocks_around_the_longest():
    texts = ["One.", "Two.", "Three.", random_sentences(5), "Four.", "Five.", "Six."]
    assert extract_blocks("".join(f"<div><p>{text}" for text in texts)) == texts


def test_edge_case_pages(spark):
    long_text = random_sentences(20_000)
    boilerplate_html = f"<nav>{NOTE}</nav><article></article><ul>{LINKS}</ul>"
    cases = [
        (None, ""),
        ("", ""),
        (boilerplate_html, ""),
        ("bare text", "bare text"),
        ("</div><p", ""),
    ]
    cases += [("<div>" * 20_000 + "deep", "deep"), (f"<p>{long_text}", long_text)]
    cases += [("<div><p>Again." * 5_000, " ".join(["Again."] * 5_000))]
    rows = [(n % 3 or None, None, html) for n, (html, _) in enumerate(cases * 2)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = extract_main_text(pages, "html", "page_id", "url").drop("blocks")
    assert_same_rows(
        actual, [(*row[:2], text) for row, (_, text) in zip(rows, cases * 2)]
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_table_matches_article_element_text(spark, sample_tables):
    expected = []
    for page_id, url, html in read_table_rows(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables), expected)
