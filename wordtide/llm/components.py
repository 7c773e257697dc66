"""Connected components of an edge list, computed by recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.frames import materialize
from wordtide.operators.joins import skew_join

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` with its `root`, the smallest node ID in its connected component.

    `edges_df` should already be materialized, with the endpoints in columns `a` and `b`.

    Tasks contract `links_per_task` edges at a time. A node assigned to several local roots connects those
    roots, and this much smaller edge list is contracted recursively. Its edges are partitioned by a
    pseudo-randomly chosen endpoint, so even a long chain shrinks by a constant factor at each level.
    """
    n_edges = edges_df.count()

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
            )
            while edge_buffer.shape[1] > links_per_task:
                yield _find_roots(edge_buffer[:, :links_per_task])
                edge_buffer = edge_buffer[:, links_per_task:]
        yield _find_roots(edge_buffer)

    local_roots_df = (
        edges_df.select("a", "b")
        .coalesce(n_edges // links_per_task + 1)
        .mapInArrow(contract_edges, "node long, root long")
    )
    if n_edges < links_per_task:
        return materialize(local_roots_df)

    local_roots_df = materialize(local_roots_df)
    min_roots_df = materialize(
        local_roots_df.groupBy("node").agg(F.min("root").alias("a"))
    )
    root_edges_df = (
        skew_join(local_roots_df, min_roots_df, ["node"], ["root"])
        .select("a", F.col("root").alias("b"))
        .filter("a != b")
        .distinct()
    )
    partition_key = F.least(
        F.xxhash64("a", F.lit(n_edges)), F.xxhash64("b", F.lit(n_edges))
    )
    rebalanced_df = (
        root_edges_df.withColumn("hub", partition_key)
        .hint("rebalance", "hub")
        .sortWithinPartitions("hub")
    )
    merged_df = connected_components(
        materialize(rebalanced_df), links_per_task
    ).withColumnRenamed("node", "a")
    return materialize(
        skew_join(min_roots_df, merged_df, ["a"], ["node"]).select(
            "node", F.coalesce("root", "a").alias("root")
        )
    )


def _find_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find on a 2 x N edge array: attach each root to its smallest neighbour, compress paths, repeat."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
