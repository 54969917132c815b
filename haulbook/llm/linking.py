"""Connected components of an edge list, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import lookup, checkpoint_and_count
from haulbook.llm.tasks import Columns, choose_bucket_count, map_groups

_PARENT_LINK_SCHEMA = "child bigint, parent bigint, is_guest boolean"
_LINKS_PER_BUCKET = 250_000


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each `left[i]` and `right[i]`. Each component is labelled with its lowest index."""
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents


def find_local_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest id in each element's component. Edges index into `ids`, and equal ids are the same node."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    return unique_ids[
        union_components(np.arange(len(unique_ids)), nodes[left], nodes[right])[nodes]
    ]


def _assign_parents(batch: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
    """Set each non-root node's parent to the lowest id in its component within a batch of buckets.

    The batch holds all outgoing edges of each `child`. Any other node that is assigned a parent is flagged
    `is_guest`, as it may have a different parent in another bucket.
    """
    ids = np.concatenate([batch["child"].to_numpy(), batch["parent"].to_numpy()])
    root_ids = find_local_components(
        ids, np.arange(len(batch)), len(batch) + np.arange(len(batch))
    )
    first_indices = np.unique(ids, return_index=True)[1]
    first_indices = first_indices[ids[first_indices] != root_ids[first_indices]]
    yield {
        "child": ids[first_indices],
        "parent": root_ids[first_indices],
        "is_guest": first_indices >= len(batch),
    }


def find_connected_components(edges: DataFrame, id_column: str) -> DataFrame:
    """Return `id_column` and `component_id` for each id in `edges` (`id_column`, `linked_to`) connected to a lower id.

    Edges point from higher to lower ids. Each iteration merges every node's parents, one hash bucket at a time, then
    applies pointer jumping. Each component converges to a star, in a few iterations for dense graphs and a
    logarithmic number for chains. The root of a large star is only used as a join key, so Spark can split the skew.
    """
    edges = edges.selectExpr(
        f"greatest({id_column}, linked_to) AS child",
        f"least({id_column}, linked_to) AS parent",
    )
    edges, edge_count = checkpoint_and_count(edges.where("child != parent"))
    bucket = F.pmod(
        F.xxhash64("child"),
        F.lit(choose_bucket_count(edges.sparkSession, edge_count, _LINKS_PER_BUCKET)),
    )
    while True:
        parent_edges = map_groups(
            edges.distinct().withColumn("bucket", bucket),
            ["bucket"],
            _assign_parents,
            _PARENT_LINK_SCHEMA,
        )
        parent_edges, external_count = checkpoint_and_count(
            parent_edges, where="is_guest"
        )
        grandparents = parent_edges.selectExpr(
            "child AS parent", "parent AS grandparent"
        )
        if external_count:
            grandparents = grandparents.groupBy("parent").agg(
                F.min("grandparent").alias("grandparent")
            )
        ancestors = parent_edges.join(lookup(grandparents), "parent", "left")
        ancestors, updated_count = checkpoint_and_count(
            ancestors, where="grandparent IS NOT NULL"
        )
        edges = ancestors.selectExpr("child", "coalesce(grandparent, parent) AS parent")
        if not (external_count or updated_count):
            return lookup(edges.toDF(id_column, "component_id"))
