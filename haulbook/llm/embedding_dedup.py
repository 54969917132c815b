"""Near-duplicate detection for embeddings by cosine similarity, using a subspace pigeonhole join (see `subspaces`).

Identical vectors are deduplicated into one point. Points are hash-partitioned into stripes that fit in a task, and
each pair of stripes forms one tile. Each tile runs the range joins for all blocks and verifies the candidates against
the full vectors, so a vector is shuffled once per stripe regardless of the number of blocks. A tile emits a link count
and one linked ID per point rather than all pairs. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import lookup, checkpoint
from haulbook.llm.linking import (
    union_components,
    find_local_components,
    find_connected_components,
)
from haulbook.llm.subspaces import Subspaces, rescale_vectors
from haulbook.llm.tasks import Columns, map_groups, select_columns

SubspacesFactory = Callable[[int], Subspaces]

_TILE_KEY = ["dimensions", "low_stripe", "high_stripe"]
_MIN_STRIPE_ROWS = 2048
_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"""


def _assign_tiles(points: DataFrame, stripe_values: int) -> DataFrame:
    """Replicate each point to its stripe's tiles, using the fewest stripes that fit in memory and keep cores busy."""
    stripes_for_parallelism = math.isqrt(
        2 * points.sparkSession.sparkContext.defaultParallelism
    )
    points = points.withColumn("dimensions", F.size("embedding"))
    min_stripes_sql = f"ceil(count * dimensions / {stripe_values})"
    stripes = f"greatest({min_stripes_sql}, least(count DIV {_MIN_STRIPE_ROWS}, {stripes_for_parallelism})) AS stripes"
    return (
        points.join(
            lookup(
                points.groupBy("dimensions").count().selectExpr("dimensions", stripes)
            ),
            "dimensions",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(point_id), stripes) AS stripe",
            "explode(sequence(0, stripes - 1)) AS other",
        )
        .withColumns(
            {
                "low_stripe": F.least("stripe", "other"),
                "high_stripe": F.greatest("stripe", "other"),
            }
        )
        .drop("stripes", "other")
    )


def _join_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, subspaces_of: SubspacesFactory
) -> Iterator[Columns]:
    for start, end in pairwise(bounds):
        tile = batch.slice(start, end - start)
        dimensions, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        vectors = rescale_vectors(
            tile["embedding"].flatten().to_numpy().reshape(-1, dimensions)
        )
        stripes = tile["stripe"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        components = np.arange(len(tile))
        sides = np.flatnonzero(stripes == low), (
            None if low == high else np.flatnonzero(stripes == high)
        )
        for left, right in subspaces_of(dimensions).links(vectors, *sides):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            components = union_components(components, left, right)
        linked = np.flatnonzero(link_counts)
        root_ids = find_local_components(
            tile["vec_id"].to_numpy(), linked, components[linked]
        )[linked]
        yield {
            **select_columns(tile, ["point_id", "vec_id"], linked),
            "links": link_counts[linked],
            "linked_to": root_ids,
        }


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_dimensions: int = 8,
    stripe_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Link exactly the pairs of `embeddings` (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    The other parameters only affect performance. A stripe holds at most about `stripe_values` vector elements.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it), `component_id`
    (the lowest ID in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked, nor are vectors
    of different lengths. A row with a null ID is never linked either; it is kept, with a null component. Rows with the
    same ID share a component, and duplicate rows are linked like any other identical vectors. Other columns are
    ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or min(block_dimensions, stripe_values) < 1:
        raise ValueError("threshold must be from -1 to 1, and sizes at least 1")
    df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT)",
        "embedding",
        f"coalesce({_IS_VALID_EMBEDDING}, false) AS usable",
    )
    points = checkpoint(
        df.where("usable")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("point_id", F.monotonically_increasing_id())
    )
    subspaces_factory = partial(
        Subspaces, block_dimensions=block_dimensions, threshold=threshold, seed=seed
    )
    schema = "point_id bigint, vec_id bigint, links bigint, linked_to bigint"
    join_tiles = partial(_join_tiles, subspaces_of=subspaces_factory)
    edges = checkpoint(
        map_groups(_assign_tiles(points, stripe_values), _TILE_KEY, join_tiles, schema)
    )

    link_counts = edges.groupBy("point_id").agg(F.sum("links").alias("links"))
    point_links = points.join(link_counts, "point_id", "left").selectExpr(
        "embedding", "vec_id AS linked_to", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    # Use a hash as the leading join key so the sort rarely has to compare full vectors.
    sides = [
        side.withColumn("hash", F.xxhash64("embedding"))
        for side in (df.where("usable"), point_links)
    ]
    valid_df = checkpoint(
        sides[0]
        .join(sides[1], ["hash", "embedding"])
        .select("vec_id", "linked_to", "n_links")
    )
    components = find_connected_components(
        edges.select("vec_id", "linked_to").union(valid_df.drop("n_links")), "vec_id"
    )
    return (
        valid_df.drop("linked_to")
        .union(df.where("NOT usable").selectExpr("vec_id", "0L"))
        .join(components, "vec_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
