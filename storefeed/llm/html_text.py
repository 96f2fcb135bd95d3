"""Extract the main text of web pages by removing site templates (Gibson, Punera and Tomkins, 2005).

The first pass hashes every page's element subtrees and counts them per host. The second pass
removes subtrees that recur on many of a host's pages. Ads, comments and similar content vary
between pages and never recur, so elements marked up as boilerplate are removed as well.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.batches import (
    Batches,
    Columns,
    as_lists,
    as_structs,
    map_batches,
    sizes_to_offsets,
    slices,
)
from storefeed.llm.corpus import coalesce_to_empty
from storefeed.llm.html_blocks import ARTICLE, Block, Page
from storefeed.operators.joins import join_lookup, prepare_for_skew_join
from storefeed.storage.scratch import materialize

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"

# Emitted once per page alongside its subtree hashes, to count the pages of each host.
_PAGE_COUNT_SENTINEL = 0


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (``pages``) and fraction (``share``) of a host's distinct pages that contain a template subtree.

    Higher thresholds apply inside an ``article`` element, since articles can quote each other.
    """

    pages: int = 3
    share: float = 0.3
    pages_in_article: int = 8
    share_in_article: float = 0.8


def learn_templates(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per ``host`` with a detected ``template``, an array of subtree hashes.

    Pages are deduplicated by content within each host, so copies of an article are not mistaken
    for a template. A template has at most ``1 / share`` times as many subtrees as an average page.
    """
    host_pages_df = (
        _with_hosts(pages_df).filter("host IS NOT NULL").select("host", "html")
    )
    hashed_df = map_batches(
        host_pages_df,
        _hash_subtrees,
        "host string, subtrees array<struct<hash: long, zone: long>>",
    )
    counts_df = (
        hashed_df.distinct()
        .select("host", F.inline("subtrees"))
        .groupBy("host", "hash", "zone")
        .count()
    )
    counts_df = materialize(
        counts_df.filter(
            F.col("count") >= min(thresholds.pages, thresholds.pages_in_article)
        )
    )
    host_totals_df = counts_df.filter(F.col("hash") == _PAGE_COUNT_SENTINEL).select(
        "host", F.col("count").alias("total")
    )
    article_threshold = F.greatest(
        F.lit(thresholds.pages_in_article), F.col("total") * thresholds.share_in_article
    )
    default_threshold = F.greatest(
        F.lit(thresholds.pages), F.col("total") * thresholds.share
    )
    recurring_df = counts_df.filter(F.col("hash") != _PAGE_COUNT_SENTINEL).join(
        prepare_for_skew_join(host_totals_df), "host"
    )
    recurring_df = recurring_df.filter(
        F.col("count")
        >= F.when(F.col("zone") == ARTICLE, article_threshold).otherwise(
            default_threshold
        )
    )
    return materialize(
        recurring_df.groupBy("host").agg(F.collect_list("hash").alias("template"))
    )


def extract_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_chars`` (text length in code points).

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined in page order with blank lines. See ``main_text`` for which blocks are kept.

    Every row is processed in full, even if its ID is null or duplicated. Null or empty HTML produces
    empty text, and no template is applied if the URL is null or has no host. Other columns are
    ignored, and empty input returns no rows.
    """
    joined_df = join_lookup(_with_hosts(pages_df), templates_df, "host", "left")
    extracted_df = map_batches(
        joined_df, _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, template: Collection[int] = ()) -> str:
    """Extract a page's main text, excluding subtrees whose hashes are in ``template``.

    If any remaining blocks are in an article or, failing that, the main element, only those are kept.
    Link-heavy blocks outside an article are dropped. If there is exactly one headline, blocks outside
    its container are dropped too, such as teasers and comments not marked up as boilerplate.
    """
    page = Page(html)
    blocks = {
        i: block
        for i, block in enumerate(page.blocks)
        if block.zone == ARTICLE or not block.mostly_links
    }
    for tree in page.subtrees:
        for i in range(tree.first, tree.end) if tree.hash in template else ():
            blocks.pop(i, None)
    best_zone = max((block.zone for block in blocks.values()), default=None)
    blocks = {i: block for i, block in blocks.items() if block.zone == best_zone}
    return "\n\n".join(
        blocks[i].text for i in _find_headline_block_range(page, blocks) if i in blocks
    )


def _find_headline_block_range(page: Page, blocks: Mapping[int, Block]) -> range:
    """Return the block range of the headline's article or innermost ancestor with at least a third of the body text."""
    full_range = range(len(page.blocks))
    headline_indices = [i for i, block in blocks.items() if block.tag == "h1"]
    if len(headline_indices) != 1:
        return full_range
    text_lengths = (
        len(blocks[i].text) if i in blocks and i not in headline_indices else 0
        for i in full_range
    )
    prefix_sums = list(accumulate(text_lengths, initial=0))
    ancestors = [
        tree for tree in page.subtrees if tree.first <= headline_indices[0] < tree.end
    ]
    article_index = max(sum(tree.zone == ARTICLE for tree in ancestors) - 1, 0)
    candidates = (
        tree
        for tree in ancestors[article_index:]
        if 3 * (prefix_sums[tree.end] - prefix_sums[tree.first]) >= prefix_sums[-1]
    )
    return next((range(tree.first, tree.end) for tree in candidates), full_range)


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host")
    return pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        coalesce_to_empty("html"),
        host,
    )


def _hash_subtrees(batches: Batches) -> Columns:
    for batch in slices(batches, "html"):
        parsed_pages = map(Page, batch["html"].tolist())
        page_subtrees = [
            sorted(
                {
                    (_PAGE_COUNT_SENTINEL, 0),
                    *((tree.hash, tree.zone) for tree in page.subtrees),
                }
            )
            for page in parsed_pages
        ]
        hashes, zones = np.array(
            [tree for subtrees in page_subtrees for tree in subtrees], np.int64
        ).T
        yield batch["host"], as_lists(
            sizes_to_offsets([len(subtrees) for subtrees in page_subtrees]),
            as_structs(hash=hashes, zone=zones),
        )


def _extract_text_batches(batches: Batches) -> Columns:
    for batch in slices(batches, "html"):
        templates = (set(hashes or ()) for hashes in batch["template"].tolist())
        yield batch["page_id"], batch["url"], list(
            map(main_text, batch["html"].tolist(), templates)
        )
