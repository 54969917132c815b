"""Gapless surrogate keys for any number of rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.sources.scratch import pin


class NumberedRows(NamedTuple):
    rows: DataFrame
    ids_used: int
    highest_id: int


def assign_ids(
    df: DataFrame,
    id_column: str,
    start_id: int,
    order_by: Sequence[str],
    where: str = "true",
) -> NumberedRows:
    """Assign consecutive ids from `start_id` to the rows matching `where`; other rows get a null id.

    `order_by` must uniquely identify a row; nulls sort last. Rows are range-partitioned, numbered within
    each partition and checkpointed, so ids are independent of the input partitioning and stable across
    task retries. Only one summary row per partition is collected to the driver. Range partitioning reads
    its input twice, so materialize `df` first if it is expensive to compute.
    """
    sort_columns = [F.desc("_wanted"), *map(F.asc_nulls_last, order_by)]
    indexed = pin(
        df.selectExpr("*", f"({where}) IS TRUE AS _wanted")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        indexed.where("_wanted")
        .groupBy("_part")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_id = start_id
    for partition_id, first_index, row_count in partition_stats:
        offsets[partition_id] = next_id - first_index
        next_id += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    data_columns = [column for column in df.columns if column != id_column]
    numbered = indexed.selectExpr(
        *data_columns, f"IF(_wanted, _place + {offset_sql}, NULL) AS {id_column}"
    )
    return NumberedRows(numbered, next_id - start_id, next_id - 1)


def assign_ids_to_last_rows(
    df: DataFrame, id_column: str, start_id: int, order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the last `k` rows with the ids that `assign_ids` would assign, using a count instead of a full sort.

    The `order_by` columns must not be null.
    """
    last_rows = df.orderBy(*map(F.desc, order_by)).limit(k)
    keyed_row = F.struct(
        F.struct(*order_by).alias("place"), F.struct(*df.columns).alias("row")
    )
    highest_id = df.select(F.count("*") + (start_id - 1)).scalar()
    return (
        last_rows.agg(
            F.sort_array(F.collect_list(keyed_row), asc=False).alias("last_rows")
        )
        .select(F.posexplode("last_rows").alias("from_end", "placed"))
        .select("placed.row.*", (highest_id - F.col("from_end")).alias(id_column))
    )
