"""Extract the main text of web pages using a site style tree (based on Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which elements with the same path share a node. A node is important if
it varies across pages, either in *presentation* (its sequence of children) or in *content* (its text blocks). Both are
measured by entropy. The tree is a table with one row per node, built by aggregating over all pages, so even a large
host is never collected into a single task. `main_text` then uses the importance scores to prune each page.
"""

from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    ln,
    lower,
    map_from_entries,
    regexp_extract,
    struct,
    try_divide,
)

from acclaim.llm.batches import map_slices
from acclaim.llm.documents import digest, filled
from acclaim.llm.html_outline import Outline, parse_page, hash64
from acclaim.llm.main_text import PruningConfig, main_text
from acclaim.operators.skew import salted_join
from acclaim.runtime import stage

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_BRANCHES_SCHEMA = "page binary, place int, node long, style long, blocks array<struct<block long, chars long>>"
_OUTLINES_SCHEMA = "page binary, page_id long, url string, outline string"


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Map each `(page_id, url, html)` row to `(page_id, url, text)`, with one line per block of the main subtree.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and comments are
    excluded. Null, empty or text-free HTML yields an empty text; long, deeply nested or malformed HTML is parsed in
    full. If branches tie on importance, the first is chosen as the body. Pages without a host are treated as one site.
    Null and duplicate ids pass through. Duplicate rows get identical texts, and duplication never causes their article
    to be pruned as boilerplate. Empty input returns no rows.
    """
    branches = stage(extract_page_branches(pages, pruning.names))
    shared_nodes = build_site_style_tree(branches, pruning.attenuation).where(
        "pages > 1"
    )
    scored_branches = salted_join(
        branches.select("page", "place", "node"),
        shared_nodes.select("node", "importance"),
        ["node"],
    )
    importance_map = map_from_entries(
        collect_set(struct("place", F.round("importance", 6)))
    ).alias("importance")
    # Re-reading the pages uses less disk than materializing their blocks, and the raw HTML is never shuffled.
    outlines = map_slices(
        _with_host_and_page_key(pages),
        partial(_parse_outlines, pruning.names),
        _OUTLINES_SCHEMA,
    )
    scored_pages = salted_join(
        outlines,
        scored_branches.groupBy("page").agg(importance_map),
        ["page"],
        "left",
        counted=branches,
    )
    return map_slices(
        scored_pages.drop("page"),
        partial(_prune_pages, pruning),
        "page_id long, url string, text string",
    )


def extract_page_branches(pages: DataFrame, names: bool = True) -> DataFrame:
    """Return one row per page and branch containing text, with its style tree `node`, `style` and hashed `blocks`."""
    return map_slices(
        _with_host_and_page_key(pages).select("page", "host", "html"),
        partial(_parse_branches, names),
        _BRANCHES_SCHEMA,
    )


def build_site_style_tree(branches: DataFrame, attenuation: float) -> DataFrame:
    """Return one row per `node` containing text, with its `presentation`, `content` and combined `importance` scores.

    Entropies use the node's page count as the log base, so they lie between 0 and 1. A block that appears on all of
    those pages has entropy 1, and content importance is 1 minus the mean entropy of the node's text.
    """
    style_counts = branches.groupBy("node", "style").agg(count("*").alias("uses"))
    style_stats = style_counts.groupBy("node").agg(
        F.sum("uses").alias("pages"),
        count("*").alias("styles"),
        _mean_log_uses("uses").alias("style_log"),
    )
    grouped_blocks = branches.select("node", inline("blocks")).groupBy("node", "block")
    block_counts = grouped_blocks.agg(
        count("*").alias("uses"), F.sum("chars").alias("chars")
    )
    content_stats = block_counts.groupBy("node").agg(
        _mean_log_uses("chars").alias("block_log")
    )
    presentation, content = (
        1 - coalesce(try_divide(mean_log, ln("pages")), lit(0.0))
        for mean_log in ("style_log", "block_log")
    )
    importance = 1 - (1 - content) * (
        1 - presentation * (1 - F.pow(lit(attenuation), "styles"))
    )
    score_cols = (
        presentation.alias("presentation"),
        content.alias("content"),
        importance.alias("importance"),
    )
    return style_stats.join(content_stats, "node").select("node", "pages", *score_cols)


def _mean_log_uses(weight_col: str) -> Column:
    return F.sum(col(weight_col) * ln("uses")) / F.sum(weight_col)


def _with_host_and_page_key(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(filled(pages["url"])), _HOST_PATTERN, 1)
    html = filled(pages["html"])
    id_cols = pages["page_id"].cast("long").alias("page_id"), pages["url"].cast(
        "string"
    ).alias("url")
    return pages.select(
        *id_cols,
        host.alias("host"),
        html.alias("html"),
        digest(*id_cols, html).alias("page")
    )


def _parse_branches(names: bool, batch: pa.RecordBatch) -> list:
    rows = []
    for page_key, host, html in zip(*batch.to_pydict().values()):
        page, blocks_by_branch = parse_page(html, host, names), defaultdict(Counter)
        for block in page.outline.blocks:
            blocks_by_branch[block.branch][hash64(block.text.encode())] += len(
                block.text
            )
        rows += [
            (
                page_key,
                branch,
                page.nodes[branch],
                page.styles[branch],
                [*char_counts.items()],
            )
            for branch, char_counts in blocks_by_branch.items()
        ]
    return [list(column) for column in zip(*rows)] or [[]] * 5


def _parse_outlines(names: bool, batch: pa.RecordBatch) -> list:
    pages = zip(batch["html"].to_pylist(), batch["host"].to_pylist())
    return [
        batch["page"],
        batch["page_id"],
        batch["url"],
        [parse_page(*page, names).outline.dump() for page in pages],
    ]


def _prune_pages(pruning: PruningConfig, batch: pa.RecordBatch) -> list:
    pages = zip(batch["outline"].to_pylist(), batch["importance"].to_pylist())
    texts = [
        main_text(Outline.load(outline), dict(importance or ()), pruning)
        for outline, importance in pages
    ]
    return [batch["page_id"], batch["url"], texts]
