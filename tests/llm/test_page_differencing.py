"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest

from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import generate_text, with_conflicting_columns
from wellgrid.llm import queries
from wellgrid.llm.corpus import SCHEMAS
from wellgrid.llm.page_differencing import extract_main_text

# Maps HTML to its expected main text, for pages with no same-host neighbours to diff against.
STANDALONE_PAGES = {
    "<p>a &amp; b&#33;\n\t<b>c</b>d&nbsp; </p>"
    "e<br>f<p>1 < 2 &lt;p&gt;": "a & b! cd\ne\nf\n1 < 2 <p>",
    "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes": "yes",
    "<P title='a>b' class=story>one<P>two<ul><li>three<li>four</ul>"
    "<table><tr><td>5<td>6": "one\ntwo\nthree\nfour\n5\n6",
    "<header><h1>Site</h1></header><nav>menu</nav><p>text</p>"
    "<aside>side</aside><footer>end": "text",
    "<div class='cookie-notice'>ok?</div><div id=topAd>buy</div>"
    "<p class=lead>text</p><form>name</form>": "text",
    "<p hidden>a</p><p style='display: none'>b</p>"
    "<p>c<span class=ad>d</span><button>e</button></p>": "c",
    "teaser<article><header><h1>Head</h1></header><p>body"
    "<section id=comments><article>me too</article></section></article>": "Head\nbody",
    "<h1>Head</h1>other<div class=entry-content><h2 id=related-work>Work</h2>"
    "<a href=x>body</a></div>": "Head\nWork\nbody",
    "<body class=sidebar><form><div class=has-sidebar><h1>Head</h1><p>body</p>"
    "<div class=sidebar>x</div></div></form>": "Head\nbody",
    "<div><a href=a>Home</a> | <a href=b>News</a></div>"
    "<div><h1>Head</h1><p>a long body</p></div><div>Buy</div>": "Head\na long body",
    "<main><article><h1>Head</h1>body</article><article>teaser</article>more</main>": "Head\nbody",
    "<div><h2>Head</h2><p>one<p>two<p>three</div>"
    "<div>a much longer reply</div>": "Head\none\ntwo\nthree",
    "<div><h2>One</h2>a long section</div><div><h2>Two</h2>end": "One\na long section\nTwo\nend",
    "<nav>menu</nav><article></article>": "",
    "</div></b>text<script>never closed": "text",
    "<div>" * 20_000 + "deep" + "<b>" * 20_000 + "</i>" * 20_000: "deep",
}


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"]), "text", "host", "digest"
    )
    return extract_main_text(pages_df, keep=["page_id", "host", "text"])


def make_unmarked_page(site, lines):
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<div>{line}</div>" for line in lines)
    return f"<div>Welcome to {site}</div><div>Sections of {site}</div>{body}<div>Made by {site}</div>"


def test_standalone_pages_use_markup_heuristics(spark):
    rows = [
        (i, f"http://host{i}.example/", page) for i, page in enumerate(STANDALONE_PAGES)
    ]
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text"),
        enumerate(STANDALONE_PAGES.values()),
    )


@pytest.mark.usefixtures("at_both_scales")
def test_removes_lines_shared_with_neighbouring_urls(spark):
    sites = [("https://www.hot.example/news", "the news")] * 150
    sites += [("http://HOT.example/shop", "the shop")] * 5
    sites += [("http://pair.example:8080", "a pair")] * 2
    articles = [
        [generate_text(i, 8), generate_text(-i - 500, 20)] for i in range(len(sites))
    ]
    rows = [
        (i, f"{url}/{i}?a=1#top", make_unmarked_page(site, articles[i]))
        for i, (url, site) in enumerate(sites)
    ]
    expected = [
        (i, "extra", "\n".join(lines), 5, 3) for i, lines in enumerate(articles)
    ]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_alignment_preserves_article_line_matching_boilerplate(spark):
    lines = [generate_text(1, 9), "Welcome to it", generate_text(2, 9)]
    rows = [
        (1, "http://a/1", make_unmarked_page("it", lines)),
        (2, "http://a/2", make_unmarked_page("it", [generate_text(3, 30)])),
    ]
    assert run_extraction(spark, rows).filter("page_id = 1").first().text == "\n".join(
        lines
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article_lines = [generate_text(1, 60), generate_text(2, 60)]
    rows = [
        (i, f"http://a/story?v={i}", make_unmarked_page("a", article_lines))
        for i in range(20)
    ]
    rows += [
        (
            20,
            "http://a/story?print",
            make_unmarked_page("a", article_lines) + "<!-- print -->",
        ),
        (21, "http://a/z", make_unmarked_page("a", [generate_text(3, 60)])),
    ]
    expected = [(i, "\n".join(article_lines)) for i in range(21)] + [
        (21, generate_text(3, 60))
    ]
    assert_same_rows(run_extraction(spark, rows).select("page_id", "text"), expected)


def test_lines_in_article_tag_are_removed_only_if_shared_by_all_neighbours(spark):
    articles = [[generate_text(i, 20)] + ["A quotation"] * (i < 4) for i in range(8)]
    rows = [
        (
            i,
            f"http://a/{i}",
            f"<article><p>{'<p>'.join(a)}<p>Tell your friends</article>",
        )
        for i, a in enumerate(articles)
    ]
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text"),
        [(i, "\n".join(a)) for i, a in enumerate(articles)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, "http://a/1", None),
        (2, "http://a/2", ""),
        (3, None, "same<p>3"),
        (None, "", "same<p>4"),
    ]
    rows += [
        (5, "http://b/5", make_unmarked_page("b", lines))
        for lines in (long_page_lines, ["short"])
    ] * 2
    expected = [(1, ""), (2, ""), (3, "same\n3"), (None, "same\n4")]
    expected += [(5, "\n".join(long_page_lines)), (5, "short")] * 2
    assert_same_rows(run_extraction(spark, rows).select("page_id", "text"), expected)
    assert run_extraction(spark, []).collect() == []


def test_query_extracts_article_text_from_every_page(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        article = "".join(
            re.findall("(?s)<article>(.*)</article>", row["html"] or "")
        ).replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(
        queries.page_main_texts(spark, data_dir).drop("n_lines", "n_shared_lines"),
        expected,
    )
