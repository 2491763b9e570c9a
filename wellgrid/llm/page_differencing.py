"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages.

Pages on the same host that are adjacent by URL path usually share a template. Each page is paired
with its nearest neighbours, the text lines of each pair are aligned by longest common subsequence,
and the shared lines are removed. This misses adverts, comments and menus that differ from page to
page, so lines whose markup identifies them as such are removed as well.

Only page outlines, a few bytes per line, are sorted and paired, and a host may span any number of
tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.llm.alignment import longest_common_subsequence
from wellgrid.llm.corpus import text_digest, unpack_struct, text_or_empty
from wellgrid.llm.html_lines import ARTICLE, FURNITURE, Page, parse_html
from wellgrid.llm.positions import with_neighbours
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import ensure_parallelism
from wellgrid.storage import materialize

_URL_PATTERN = r"(?si)^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/{0,2}(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
_OUTLINE_SCHEMA = "struct<headings: bigint, lines: array<int>, sizes: array<int>, kinds: array<tinyint>>"
# Pages with the same headings and at least this fraction of text in common are duplicates.
_DUPLICATE_PAGE_THRESHOLD = 0.8
# Minimum number of neighbours needed to override markup that marks a line as article content.
_ARTICLE_MIN_VOTES = 4


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), radius: int = 4
) -> DataFrame:
    """Extract the main text of each page from its ``url`` and ``html``.

    Returns the ``keep`` columns, ``text``, ``n_lines`` and ``n_shared_lines``. ``text`` holds the
    remaining blocks in page order, one per line, with HTML entities decoded and whitespace
    collapsed. A page's neighbours are the ``radius`` distinct pages before and after it on its
    host, excluding duplicates of its own article. A line counts as shared if it matches at least a
    third of the neighbours and at least two, or the only neighbour. A line marked up as article
    content must match all neighbours, and at least four.

    Pages without neighbours or without a host (e.g. a null URL) are filtered by markup alone. Null
    HTML gives an empty text. Duplicate rows are preserved, other columns are ignored, and output
    columns overwrite ``keep`` columns of the same name.
    """
    url = text_or_empty("url")
    keyed_pages = ensure_parallelism(
        pages.select(
            F.struct(*keep).alias("kept"),
            F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            text_digest("html"),
            text_or_empty("html"),
        )
    )

    @F.arrow_udf("struct<text: string, n_lines: bigint>")
    def remove_boilerplate(html_docs: pa.Array, shared_lines: pa.Array) -> pa.Array:
        parsed = (parse_html(html.as_py()) for html in html_docs)
        rows = [
            (_build_main_text(page, set(indices.as_py())), len(page.lines))
            for page, indices in zip(parsed, shared_lines)
        ]
        return pa.array(
            rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64())])
        )

    joined = LookupTable(_find_shared_lines(keyed_pages, radius)).join(
        keyed_pages, ["host", "digest"], "left"
    )
    joined = joined.withColumn("shared", F.expr("coalesce(shared, array())"))
    output_cols = {
        "text": F.col("left.text"),
        "n_lines": F.col("left.n_lines"),
        "n_shared_lines": F.size("shared").cast("long"),
    }
    return unpack_struct(
        joined.withColumn("left", remove_boilerplate("html", "shared")),
        "kept",
        output_cols,
    )


def _find_shared_lines(keyed_pages: DataFrame, radius: int) -> DataFrame:
    """Return ``host``, ``digest`` and ``shared`` line indices for each page with shared lines."""
    int_list_type = pa.list_(pa.int32())
    outline_type = pa.struct(
        {
            "headings": pa.int64(),
            "lines": int_list_type,
            "sizes": int_list_type,
            "kinds": pa.list_(pa.int8()),
        }
    )

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def build_outlines(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(parse_html(html.as_py())) for html in html_docs],
            outline_type,
        )

    @F.arrow_udf("array<int>")
    def compare_outlines(outlines: pa.Array, neighbours: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_template_lines(a.as_py(), b.as_py())
                for a, b in zip(outlines, neighbours)
            ],
            int_list_type,
        )

    outlines = keyed_pages.filter("host != ''").select(
        "host", "digest", "path", build_outlines("html").alias("outline")
    )
    distinct_pages = outlines.groupBy("host", "digest").agg(
        F.min("path").alias("path"), F.first("outline").alias("outline")
    )
    distinct_pages = distinct_pages.selectExpr(
        "digest", "path", "struct(host, outline) AS page"
    )
    distinct_pages = materialize(distinct_pages, "outlines", compression="zstd")
    paired = with_neighbours(
        distinct_pages, ["page.host", "path", "digest"], "page", radius
    )
    neighbours = F.expr("filter(neighbours, other -> other.host = page.host).outline")
    shared_lines = compare_outlines.asNondeterministic()(
        "page.outline", neighbours
    ).alias("shared")
    return paired.select("page.host", "digest", shared_lines).filter("size(shared) > 0")


def _build_outline(page: Page) -> dict:
    """Return a hash of the headings, and each line's hash, size (0 for boilerplate) and kind."""
    headings = [
        line.text
        for line in page.lines
        if line.tag in ("h1", "h2", "h3") and line.kind != FURNITURE
    ]
    return {
        "headings": zlib.crc32("\n".join(headings).encode()),
        "lines": [
            zlib.crc32(f"{line.tag}>{line.text}".encode()) - 2**31
            for line in page.lines
        ],
        "sizes": [len(line.text) * (line.kind != FURNITURE) for line in page.lines],
        "kinds": [line.kind for line in page.lines],
    }


def _find_template_lines(outline: dict, neighbours: list[dict]) -> list[int]:
    votes, n_voters = Counter(), 0
    for neighbour in neighbours:
        aligned = longest_common_subsequence(outline["lines"], neighbour["lines"])
        shared_size = sum(outline["sizes"][i] for i in aligned)
        max_size = max(sum(outline["sizes"]), sum(neighbour["sizes"]))
        if (
            outline["headings"] != neighbour["headings"]
            or shared_size < _DUPLICATE_PAGE_THRESHOLD * max_size
        ):
            votes.update(aligned)
            n_voters += 1
    article_threshold = max(n_voters, _ARTICLE_MIN_VOTES)
    default_threshold = max(min(n_voters, 2), n_voters / 3)
    return sorted(
        i
        for i, n in votes.items()
        if n
        >= (article_threshold if outline["kinds"][i] == ARTICLE else default_threshold)
    )


def _build_main_text(page: Page, shared_lines: set[int]) -> str:
    remaining = [
        i
        for i, line in enumerate(page.lines)
        if line.kind != FURNITURE and i not in shared_lines
    ]
    if any(page.lines[i].kind == ARTICLE for i in remaining):
        remaining = _select_article_lines(page, remaining)
    elif remaining:
        remaining = _select_headline_container_lines(page, remaining)
    return "\n".join(page.lines[i].text for i in remaining)


def _select_article_lines(page: Page, remaining: list[int]) -> list[int]:
    """Select the lines marked up as article content, plus their headline.

    If the page has several articles, keep only the one that contains the headline.
    """
    article_lines = [i for i in remaining if page.lines[i].kind == ARTICLE]
    headlines = [i for i in article_lines if page.lines[i].tag == "h1"]
    if not headlines:
        return [
            i for i in remaining if i < article_lines[0] and page.lines[i].tag == "h1"
        ][-1:] + article_lines
    for element in page.elements:
        span = range(element.start, element.stop)
        if element.tag == "article" and headlines[0] in span and headlines[-1] in span:
            return (
                [i for i in article_lines if i in span]
                if len(span) > 1
                else article_lines
            )
    return article_lines


def _select_headline_container_lines(page: Page, remaining: list[int]) -> list[int]:
    """Select the lines of the innermost element that contains the top-level headings and a body.

    A body is over half of the remaining text, or at least three lines that make up over a quarter
    of it. Falls back to all remaining lines if no element qualifies.
    """
    tags = [page.lines[i].tag for i in remaining]
    if "h1" not in tags and tags[0] != "h2":
        return remaining
    headline_tag = "h1" if "h1" in tags else "h2"
    headlines = [i for i, tag in zip(remaining, tags) if tag == headline_tag]
    body = set(remaining).difference(headlines)
    sizes = [len(line.text) * (i in body) for i, line in enumerate(page.lines)]
    cum_sizes, cum_lines = (
        [0, *accumulate(values)] for values in (sizes, map(bool, sizes))
    )
    for element in page.elements:
        start, stop = element.start, element.stop
        multiplier = 4 if cum_lines[stop] - cum_lines[start] >= 3 else 2
        has_body = multiplier * (cum_sizes[stop] - cum_sizes[start]) > cum_sizes[-1]
        if has_body and start <= headlines[0] and headlines[-1] < stop:
            return [i for i in remaining if start <= i < stop]
    return remaining
