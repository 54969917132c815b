"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.llm.ragged import lengths_to_bounds, is_run_start

Columns = Mapping[str, Any]

# Intermediate arrays are about 20x the size of the input text; this limit keeps them close to the CPU cache size.
_TEXT_BYTES_PER_CALL = 1 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and add this package to the workers' PYTHONPATH.

    Workers look for the package at the same path as the driver, which is required when running from a source checkout.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 4 * _TEXT_BYTES_PER_CALL)
    worker_env = spark.sparkContext.environment
    source_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if source_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, source_root])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""

    def to_signed(values: Any) -> Any:
        return (
            values.view(np.int64)
            if getattr(values, "dtype", None) == np.uint64
            else values
        )

    return pa.record_batch(
        [to_signed(columns[name]) for name in schema.names], schema=schema
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is at most `limit`."""
    starts = np.flatnonzero(is_run_start(lengths_to_bounds(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column. Texts are never split, so the longest sets peak memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_by_size(sizes, _TEXT_BYTES_PER_CALL):
            yield batch.slice(start, end - start)


def select_columns(
    batch: pa.RecordBatch, names: Sequence[str], rows: np.ndarray | None = None
) -> Columns:
    """Select the named columns from `batch`, optionally taking only the row indices in `rows`."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields mappings of column name to Arrow array, NumPy array or list."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches that each contain about 1 MB of `text`."""
    return map_partitions(
        df, lambda batches: map(func, chunk_text_batches(batches)), schema
    )


def apply_text_udf(
    func: Callable[[pa.RecordBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """Like `map_texts`, but run `func` as a UDF and return a struct column. It must return one row per input row."""
    _prepare_session(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = list(inputs)

    def apply(*columns: pa.Array) -> pa.Array:
        results = map(
            func, chunk_text_batches([pa.record_batch(list(columns), names=names)])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Spark would inline a deterministic UDF into any filter on its result and evaluate it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()(*inputs.values())


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(_group_bounds(batch, keys)[-2])
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.append(
        np.flatnonzero(is_run_start(*(batch[key].to_numpy() for key in keys))),
        len(batch),
    )


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of hash buckets needed to split `total_size` into buckets of at most about `bucket_size`.

    Always uses several buckets per shuffle partition to keep the partitions balanced.
    """
    return max(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // bucket_size),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing the group boundary offsets with each batch.

    Batching avoids the overhead of one call per small group. `keys` must be non-null integer columns, and the
    caller must bound the group size. Rows within each group are sorted by the `order` columns.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(batch, _group_bounds(batch, keys))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), apply, schema
    )
