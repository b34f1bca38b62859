"""Main-text extraction by site template (boilerplate) removal.

The first pass hashes the block-level subtrees of every page and counts pages per host and hash.
The second pass removes the recurring subtrees. Parsing twice is cheaper than storing the parsed
trees, and no HTML is shuffled as long as the templates are small and can be broadcast.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import (
    carried,
    nest_columns,
    null_to_empty,
    unnest_columns,
    with_arrow_columns,
)
from wordloom.llm.page_markup import BLOCK_TAGS
from wordloom.llm.page_text import (
    SENTENCE_CHARS,
    delete_template,
    extract_main_blocks,
    main_text,
)
from wordloom.llm.page_tree import Element, parse_html
from wordloom.llm.urls import extract_host
from wordloom.plans.joins import LookupTable, lookup_join, with_group_totals
from wordloom.plans.lineage import materialize

# Sentinel digest added to every page to count pages per host. Real digests are never negative.
ANY_PAGE = -1
# Minimum fraction and minimum number of a host's pages for a subtree to count as site-wide.
EVERYWHERE_SHARE, EVERYWHERE_PAGES = 0.9, 8
MIN_PAGES = 3
# Templates with at most this many digests are attached in full to every page of their host. For
# larger ones, each page gets only the digests it contains. The extracted text is identical.
MAX_INLINE_DIGESTS = 1000


def find_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return each host's template subtrees as (host, digest, is_everywhere), given (url, html).

    A subtree is recurring if it appears on at least `min_pages` of a host's pages, regardless of
    the host's size. Pages whose main text differs only in short lines, such as a date, are counted
    once, so copies and revisions of an article are not mistaken for a template. Pages without a
    host are ignored.
    """
    if min_pages < 2:
        raise ValueError("a template needs at least 2 pages")
    return _find_recurring_subtrees(_build_page_outlines(pages), min_pages)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the main `text` and the number of removed `template_chars` to rows of (url, html).

    `templates` is the output of `find_templates`, computed from `pages` by default. Character
    references are decoded, whitespace within a block is collapsed to a single space, and blocks
    are separated by blank lines. All rows are preserved, including duplicates, and empty input
    returns no rows. Pages are parsed in full regardless of length or nesting depth. Null, empty or
    malformed HTML yields whatever text it contains, or an empty string. Pages without a host are
    cleaned using only their markup.
    """
    outlines = _build_page_outlines(pages)
    if templates is None:
        outlines = materialize(outlines)
        templates = _find_recurring_subtrees(outlines, MIN_PAGES)
    with_template = _attach_template_digests(
        nest_columns(pages, host=extract_host("url")), outlines, templates
    )
    empty_digests = F.array().cast("array<bigint>")
    extracted = with_arrow_columns(
        with_template,
        _extract_text_batch,
        "text string, template_chars bigint",
        null_to_empty(carried("html")),
        F.coalesce("recurring", empty_digests),
        F.coalesce("everywhere", empty_digests),
    )
    return unnest_columns(
        extracted, text=F.col("text"), template_chars=F.col("template_chars")
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        F.col("host") != ""
    )
    outlines = with_arrow_columns(
        pages_with_host,
        _parse_outline_batch,
        "content bigint, digests array<bigint>",
        null_to_empty("html"),
    )
    return outlines.select(
        "host", F.xxhash64("html").alias("page"), "content", "digests"
    )


def _find_recurring_subtrees(outlines: DataFrame, min_pages: int) -> DataFrame:
    distinct_pages = outlines.groupBy("host", "content").agg(
        F.min("digests").alias("digests")
    )
    digest_counts = materialize(
        distinct_pages.select(
            "host", F.explode(F.array_append("digests", ANY_PAGE)).alias("digest")
        )
        .groupBy("host", "digest")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )

    digest = F.col("digest")
    n_pages = F.col("n_pages")
    host_page_counts = digest_counts.filter(digest == ANY_PAGE).select(
        "host", n_pages.alias("host_pages")
    )
    page_fraction = n_pages / F.col("host_pages")
    is_everywhere = (page_fraction >= EVERYWHERE_SHARE) & (n_pages >= EVERYWHERE_PAGES)
    recurring = lookup_join(
        digest_counts.filter(digest != ANY_PAGE), host_page_counts, ["host"]
    )
    return recurring.select("host", "digest", is_everywhere.alias("is_everywhere"))


def _attach_template_digests(
    pages: DataFrame, outlines: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add sorted arrays of `recurring` and site-wide (`everywhere`) digests to each page."""
    digest = F.col("digest")
    is_long = F.col("is_long")
    templates = with_group_totals(
        templates, ["host"], is_long=F.count("*") > MAX_INLINE_DIGESTS
    )
    host_digests = templates.groupBy("host", "is_long").agg(
        F.sort_array(F.collect_list(F.when(~is_long, digest))).alias("recurring"),
        F.sort_array(F.collect_list(F.when(F.col("is_everywhere"), digest))).alias(
            "everywhere"
        ),
    )
    host_lookup = LookupTable(host_digests, ["host"])
    large_template_hosts = LookupTable(
        host_lookup.table.filter(is_long).drop("is_long", "recurring"), ["host"]
    )
    if large_template_hosts.table.isEmpty():
        return host_lookup.onto(pages, "left")

    outlines = large_template_hosts.onto(outlines, "semi")
    subtrees = outlines.select("host", "page", F.explode("digests").alias("digest"))
    join_keys = ["host", "digest"]
    matched_subtrees = lookup_join(
        subtrees, templates.filter(is_long).select(join_keys), join_keys, "semi"
    )
    # Pages with colliding hashes share an array. This is safe: it holds only their host's digests.
    page_digests = matched_subtrees.groupBy("host", "page").agg(
        F.sort_array(F.collect_set(digest)).alias("recurring")
    )
    # Split the pages before joining the digest arrays, so each page goes through only one such join.
    joined_by_host = host_lookup.onto(
        large_template_hosts.onto(pages, "anti"), "left"
    ).drop("is_long")
    large_template_pages = large_template_hosts.onto(pages).withColumn(
        "page", F.xxhash64(carried("html"))
    )
    joined_by_page = lookup_join(
        large_template_pages, page_digests, ["host", "page"], "left"
    )
    return joined_by_host.unionByName(joined_by_page.drop("page"))


def _parse_outline_batch(sources: pa.Array) -> tuple:
    content_hashes, digests = [], []
    for html in sources:
        page = parse_html(html.as_py())
        digests.append(_block_digests(page))
        content_hashes.append(_hash_main_content(extract_main_blocks(page)))
    return content_hashes, digests


def _hash_main_content(blocks: list[str]) -> int:
    """Hash the blocks that are at least sentence length or at least half as long as the longest."""
    min_length = min(SENTENCE_CHARS, max(map(len, blocks), default=0) / 2)
    content = "\n".join(block for block in blocks if len(block) >= min_length)
    return xxhash.xxh3_64_intdigest(content.encode()) >> 1


def _extract_text_batch(
    sources: pa.Array, recurring: pa.Array, everywhere: pa.Array
) -> tuple:
    texts, deleted_chars = [], []
    for html, *template in zip(sources, recurring, everywhere):
        page = parse_html(html.as_py())
        digests = _block_digests(page)
        deleted_chars.append(
            delete_template(
                page,
                *(_intersect_digests(digests, digest_list) for digest_list in template)
            )
        )
        texts.append(main_text(page))
    return texts, deleted_chars


def _block_digests(page: Element) -> np.ndarray:
    digests = {
        element.digest for element in page.subtrees() if element.tag in BLOCK_TAGS
    }
    return np.array(sorted(digests), np.int64)


def _intersect_digests(digests: np.ndarray, digest_list: pa.ListScalar) -> set[int]:
    """Return the `digests` that also appear in `digest_list`, which must be sorted."""
    sorted_digests = digest_list.values.to_numpy()
    is_present = sorted_digests.searchsorted(
        digests, "right"
    ) > sorted_digests.searchsorted(digests, "left")
    return set(digests[is_present].tolist())
