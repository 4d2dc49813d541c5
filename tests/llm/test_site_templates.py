import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.page_blocks import parse_page
from holdfast.llm.site_templates import extract_main_text, find_templates
from tests.llm.corpus import (
    by_id,
    generate_text,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site: str, article: str, page_number: int) -> str:
    """Build a synthetic HTML page with no semantic markup."""
    return (
        f"<div><div>Welcome to {site}</div><div class=x{page_number}>Offers <b>here</b></div></div>"
        f"<div><p>{article}</p><div>Tell a friend about {site}</div></div><div>Imprint of {site}</div>"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp; b&nbsp; c&#233;&#x1F600;\n <b>d</b>e<p>f<br>g",
            "a & b cé😀 de\nf\ng",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p>1 < 2 &lt;b&gt;",
            "1 < 2 <b>",
        ),
        ('<p title=\'a>b\'>x</p><img alt="y>z"><p>cut off <a href="', "x\ncut off"),
        (
            "<nav>m</nav><header>h</header><p>x</p><aside>s</aside><form>f</form><footer>f",
            "x",
        ),
        (
            "<div>outside</div><article><header><h1>T</h1></header><p>x<footer>f</footer></article>",
            "T\nx",
        ),
        (
            "<main><h1>T</h1><article>x</article><div id=comments><article>c</article></div></main>",
            "T\nx",
        ),
        (
            "<div class=cookieBanner>c</div><div class=shadow>x <span class=ad><b>a</b></span></div><p hidden>h",
            "x",
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>The whole text</p></div></form><footer>f</footer>",
            "Title\nThe whole text",
        ),
        ("<ul><li><a>Home</a> | <a>News</a><li>see <a>this</a></ul>", "see this"),
        (
            "<pre>x <span class=comment># why</span></pre><table><tr><td>a<td>b<tr><td>c</table>",
            "x # why\na\nb\nc",
        ),
        ("<p><b>bold<p>next</b> on</p></div></span>end", "bold\nnext on\nend"),
        (
            f"<div>Buy</div><div><h1>T</h1><p>{'x' * 80}<p>{'y' * 80}</div><p>{'z' * 999}",
            f"T\n{'x' * 80}\n{'y' * 80}",
        ),
        (
            "<div><div><h1>T</h1><p>By me</div><div><p>The whole story</div></div><div>Buy</div>",
            "T\nBy me\nThe whole story",
        ),
        ("<div>notice</div><article></article>", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(15),
)
def test_parse_page_extracts_visible_content(html, expected):
    assert parse_page(html).text == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <tr> <b> </b> <nav> <main> <h1> <!-- &# ; x ' = <script>".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(
        line == line.strip() != ""
        for line in parse_page("".join(fragments)).text.splitlines()
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "<a href='",
        "<!--",
        "</i>",
        "<p><b>x<br>",
        "<b>x<br>",
        "<span><div></span>",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start = time.process_time()
    parse_page(piece * 40_000)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_removes_per_host_boilerplate_and_keeps_duplicate_articles(
    spark, max_broadcast
):
    articles = [generate_text(0, 30)] * 10 + [
        generate_text(seed, 30) for seed in range(1, 6)
    ]
    rows = [
        (n, f"https://A.example:80/{n}", make_non_semantic_page("A", text, n))
        for n, text in enumerate(articles)
    ]
    rows += [
        (100, "http://b.example/", "<div>Imprint of A</div>"),
        (101, None, "<div>Imprint of A</div>"),
    ]
    pages = make_df(spark, rows, PAGE_SCHEMA)
    actual = by_id(
        extract_main_text(pages, find_templates(pages), max_broadcast), "page_id"
    )
    assert [(actual[n].text, actual[n].n_template_blocks) for n in range(15)] == [
        (text, 4) for text in articles
    ]
    assert actual[100].text == actual[101].text == "Imprint of A"


def test_removes_article_blocks_only_if_shared_by_nearly_all_pages(spark):
    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{generate_text(n, 9)}<p>{'Shared by half' * (n % 2)}<div>Follow us</div></article>",
        )
        for n in range(12)
    ]
    pages = make_df(spark, rows, PAGE_SCHEMA)
    actual = by_id(extract_main_text(pages, find_templates(pages)), "page_id")
    assert [actual[n].text for n in range(12)] == [
        generate_text(n, 9) + "\nShared by half" * (n % 2) for n in range(12)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "", None),
        (2, "::", ""),
        (None, "x", "<p>a"),
        (3, "u", f"<p>{long_text}"),
        (4, "u", "b"),
        (4, "u", "b"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGE_SCHEMA), "host", "text", "template", "page"
    )
    actual = extract_main_text(pages, find_templates(pages)).collect()
    assert sorted((row.page_id or 0, row.text) for row in actual) == [
        (0, "a"),
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, "b"),
        (4, "b"),
    ]
    assert (
        extract_main_text(pages.limit(0), find_templates(pages.limit(0))).count() == 0
    )


def test_extracts_articles_from_sample_data(spark, medium_dir):
    actual = by_id(jobs.extract_articles(spark, medium_dir), "page_id")
    for page in read_input_rows(medium_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert (actual[page["page_id"]].text, actual[page["page_id"]].n_chars) == (
            expected,
            len(expected),
        )
