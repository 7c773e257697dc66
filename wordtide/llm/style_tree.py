"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node whose layout and text vary from page to page has high
entropy and is important; a node that is the same on every page is part of the template. Low-importance
branches are then pruned from each page (see `page_pruning`).

The trees are stored as a table with one row per node, built by two aggregations. No task ever holds an
entire site, so the input can be arbitrarily skewed by host.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.urls import extract_host
from wordtide.llm.arrays import list_array, lengths_to_offsets
from wordtide.llm.frames import (
    wrap_rows,
    sliced_udf,
    materialize,
    struct_array,
    unwrap_rows,
    sanitize_text,
)
from wordtide.llm.page_pruning import NodeStatistics, Page
from wordtide.operators.joins import skew_join

# A node takes 40 bytes.
MAX_BROADCAST_NODES = 2_000_000


def extract_main_text(
    pages_df: DataFrame,
    min_importance: float = 0.3,
    url_col: str = "url",
    html_col: str = "html",
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add a `text` column with each page's article blocks in page order, one per line. HTML may be any length.

    Null or empty HTML and pages without an article produce an empty string. Pages without a host form one site.
    Duplicate pages count once in their site's tree and get the same text. Empty input gives empty output.

    If the trees have at most `max_broadcast_nodes` nodes in total, they are broadcast to avoid shuffling the
    pages. Otherwise, each page is joined to its own nodes. Both strategies give the same result.
    """
    observations_df = materialize(
        _extract_node_observations(pages_df, url_col, html_col)
    )
    trees_df = materialize(_aggregate_node_statistics(observations_df))
    keyed_pages_df = wrap_rows(
        pages_df, host=_host(url_col), page=_page_key(url_col, html_col)
    )
    sanitized_html = F.coalesce(F.make_valid_utf8(F.col("row")[html_col]), F.lit(""))

    def prune_pages(
        htmls: pa.Array,
        hosts: pa.Array,
        node_lookups: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        texts = []
        for html, host, (nodes, statistics) in zip(
            htmls.to_pylist(), hosts.to_pylist(), node_lookups
        ):
            page = Page(host, html)
            texts.append(
                page.main_text(
                    _lookup_node_statistics(page, nodes, statistics), min_importance
                )
            )
        return pa.array(texts, pa.string())

    if trees_df.count() <= max_broadcast_nodes:
        broadcast_trees = pages_df.sparkSession.sparkContext.broadcast(
            _as_arrays(trees_df.toArrow().sort_by("node").columns)
        )
        extract_udf = sliced_udf(
            lambda htmls, hosts: prune_pages(
                htmls, hosts, [broadcast_trees.value] * len(htmls)
            ),
            "string",
        )
        return unwrap_rows(
            keyed_pages_df.withColumn("text", extract_udf(sanitized_html, "host")),
            "text",
        )

    def prune_with_joined_nodes(
        htmls: pa.Array, hosts: pa.Array, nodes: pa.Array
    ) -> pa.Array:
        return prune_pages(
            htmls,
            hosts,
            (
                _as_arrays(nodes[i : i + 1].flatten().flatten())
                for i in range(len(nodes))
            ),
        )

    page_nodes_df = observations_df.select(
        "page", F.explode(F.array_distinct("observations.node")).alias("node")
    ).distinct()
    page_statistics_df = (
        skew_join(materialize(page_nodes_df), trees_df, ["node"], ["page"], "inner")
        .groupBy("page")
        .agg(F.sort_array(F.collect_list(F.struct(*trees_df.columns))).alias("nodes"))
    )
    extract_udf = sliced_udf(prune_with_joined_nodes, "string")
    joined_df = keyed_pages_df.join(materialize(page_statistics_df), "page", "left")
    return unwrap_rows(
        joined_df.withColumn("text", extract_udf(sanitized_html, "host", "nodes")),
        "text",
    )


def build_style_trees(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return every `node` shared by two or more distinct pages of a host, with the fields of `NodeStatistics`."""
    return _aggregate_node_statistics(
        _extract_node_observations(pages_df, url_col, html_col)
    )


def _extract_node_observations(
    pages_df: DataFrame, url_col: str, html_col: str
) -> DataFrame:
    def extract_observations(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        page_observations = [
            Page(host, html).observations()
            for html, host in zip(htmls.to_pylist(), hosts.to_pylist())
        ]
        node, feature, n_chars = np.array(
            [observation for page in page_observations for observation in page],
            np.int64,
        ).T
        return list_array(
            struct_array(node=node, feature=feature, n_chars=n_chars),
            lengths_to_offsets(list(map(len, page_observations))),
        )

    observations_udf = sliced_udf(
        extract_observations, "array<struct<node: long, feature: long, n_chars: long>>"
    )
    observations = observations_udf(sanitize_text(html_col), _host(url_col))
    return pages_df.select(
        _page_key(url_col, html_col).alias("page"), observations.alias("observations")
    )


def _aggregate_node_statistics(observations_df: DataFrame) -> DataFrame:
    """Aggregate observations by node. A feature on `c` of a node's `m` pages has importance `1 - log c / log m`.

    Averaged over pages, this is the base-`m` entropy of the node's styles. Averaged over the node's text,
    it is one minus the entropy of each block's distribution across pages.
    """
    n_chars = F.col("n_chars")
    n_pages = F.col("n_pages")
    style_page_count = F.when(n_chars == 0, n_pages)

    def compute_importance(weight: Column) -> Column:
        feature_entropy = F.try_divide(
            F.sum(weight * F.log(n_pages)),
            F.sum(weight) * F.log(F.sum(style_page_count)),
        )
        return F.round(1 - F.coalesce(feature_entropy, F.lit(0.0)), 9)

    return (
        observations_df.groupBy(F.xxhash64("observations"))
        .agg(F.first("observations").alias("observations"))
        .select(F.inline("observations"))
        .groupBy("node", "feature")
        .agg(F.count("*").alias("n_pages"), F.sum("n_chars").alias("n_chars"))
        .groupBy("node")
        .agg(
            F.sum(style_page_count).alias("n_pages"),
            compute_importance(style_page_count).alias("style_importance"),
            compute_importance(n_chars).alias("content_importance"),
            F.try_divide(F.sum(n_chars), F.sum(style_page_count)).alias("mean_chars"),
        )
        .filter(n_pages > 1)
    )


def _as_arrays(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    nodes, *statistics = (column.to_numpy() for column in columns)
    return nodes, np.column_stack(statistics)


def _lookup_node_statistics(
    page: Page, nodes: np.ndarray, statistics: np.ndarray
) -> dict[int, NodeStatistics]:
    """Look up the page's node statistics by binary search in sorted `nodes`. A miss may add the next entry instead."""
    indices = nodes.searchsorted(list({element.node for element in page.elements}))
    indices = indices[indices < len(nodes)]
    return dict(
        zip(
            nodes[indices].tolist(),
            map(NodeStatistics._make, statistics[indices].tolist()),
        )
    )


def _host(url_col: str) -> Column:
    return F.coalesce(extract_host(sanitize_text(url_col)), F.lit(""))


def _page_key(url_col: str, html_col: str) -> Column:
    return F.xxhash64(sanitize_text(url_col), sanitize_text(html_col))
