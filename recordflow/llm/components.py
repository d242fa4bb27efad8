"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.llm.tasks import Columns, map_partitions
from recordflow.operators.skew import lookup


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of linked nodes in place. On entry and exit, each label is the smallest reachable node."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def connected_components(
    links: DataFrame, links_per_task: int = 500_000, seed: int = 0
) -> DataFrame:
    """Return `node` and `component` (the smallest reachable node) for each node linked to another node.

    `links` must have non-null `left` and `right` columns. Each pass contracts every node into its lowest-hash
    neighbour, shrinking the graph by a constant factor, until at most `links_per_task` edges remain for an in-memory
    union-find. The number of passes is therefore logarithmic even for chains. To avoid skew, high-degree nodes only
    go through aggregations or salted joins.
    """
    ordered = links.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    with temporary_table(
        ordered.filter(F.col("left") < F.col("right")).distinct(), "links"
    ) as edges:
        if edges.count() <= links_per_task:
            return materialize(
                map_partitions(
                    edges.coalesce(1), _label_components, "node long, component long"
                ),
                "components",
            )
        with temporary_table(_select_parents(edges, seed), "parents") as parents:
            for side in ("left", "right"):
                edges = (
                    lookup(edges, parents.toDF(side, "parent"), [side])
                    .drop(side)
                    .withColumnRenamed("parent", side)
                )
            roots = connected_components(edges, links_per_task, seed + 1).toDF(
                "parent", "root"
            )
            node_roots = lookup(parents, roots, ["parent"]).select(
                "node", F.coalesce("root", "parent").alias("root")
            )
            component_ids = node_roots.groupBy("root").agg(
                F.min("node").alias("component")
            )
            return materialize(
                lookup(node_roots, component_ids, ["root"]).drop("root"), "components"
            )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(side: str) -> Column:
        return F.struct(
            F.xxhash64(side, F.lit(seed)).alias("rank"), F.col(side).alias("node")
        )

    min_endpoint = F.least(rank_endpoint("left"), rank_endpoint("right"))
    endpoints = edges.select(
        min_endpoint.alias("better"), F.explode(F.array("left", "right")).alias("node")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("better.node", "better.rank").alias("parent")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        labels = np.arange(len(nodes))
        union_components(labels, *node_indices.reshape(-1, 2).T)
        yield nodes, nodes[labels]
