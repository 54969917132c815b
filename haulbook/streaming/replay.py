"""Replay stored rows through a streaming job to test it or to backfill its tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.calls import Calls
from haulbook.operators.edits import union_all
from haulbook.sources.files import Folder
from haulbook.sources.schemas import CALL_FEEDS
from haulbook.sources.scratch import new_scratch_path
from haulbook.sources.snapshot import Snapshot
from haulbook.sources.tables import Table
from haulbook.streaming.runner import RunningJob, read_parquet_stream

DEFAULT_NUM_BATCHES = 3

_BYTES_PER_FILE = 128 << 20


class ReplaySource(NamedTuple):
    """A table to replay in ascending order of the numeric or time column named by `arrival`."""

    table: Table
    arrival: str


def create_replay_stream(
    snapshot: Snapshot, source: ReplaySource, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return a stream that replays a table in ordered micro-batches of similar size.

    The table is copied once to a staging directory, with file modification times set in arrival order. Rows with
    the same arrival value stay in one file, and nulls sort first.
    """
    spark, (table, arrival_col) = snapshot.spark, source
    files_per_batch = max(
        math.ceil(
            Folder(spark, snapshot.path(table)).size() / num_batches / _BYTES_PER_FILE
        ),
        1,
    )
    staging_dir = Folder(spark, new_scratch_path(spark, f"inbox-{table.name}"))
    snapshot.read(table).repartitionByRange(
        num_batches * files_per_batch, arrival_col
    ).write.parquet(staging_dir.uri)
    part_files = [name for name in staging_dir.children("") if name.startswith("part-")]
    staging_dir.date_in_order(
        sorted(part_files, key=lambda name: int(name.split("-")[1]))
    )
    return read_parquet_stream(spark, staging_dir.uri, table, files_per_batch)


def replay(
    snapshot: Snapshot,
    sources: Sequence[ReplaySource],
    start_job: Callable[..., RunningJob],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay the sources through a job and wait for it to finish. `start_job` takes one stream per source."""
    start_job(
        *(create_replay_stream(snapshot, source, num_batches) for source in sources)
    ).wait()


def replay_calls(
    snapshot: Snapshot,
    start_job: Callable[..., RunningJob],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay requests, changes and assays in batches, advancing all three feeds to the same cutoff time.

    The job restarts for each batch and resumes from its checkpoint. Calls with a null timestamp go in the last batch.
    """
    spark = snapshot.spark
    epoch_seconds_expr = "bigint(call_time - TIMESTAMP_NTZ '1970-01-01')"
    timestamped_feeds = Calls(*map(snapshot.read, CALL_FEEDS)).timed()
    call_times = union_all(
        df.select("call_time") for df in timestamped_feeds
    ).selectExpr(f"{epoch_seconds_expr} AS second")
    (cutoffs,) = call_times.select(
        F.percentile_approx(
            "second", [(n + 1) / num_batches for n in range(num_batches)]
        )
    ).first()
    batch_index_expr = " + ".join(
        [
            "0",
            *(
                f"int(({epoch_seconds_expr} <= {cutoff}) IS NOT TRUE)"
                for cutoff in (cutoffs or [])[:-1]
            ),
        ]
    )
    staging_paths = {
        table: new_scratch_path(spark, f"inbox-{table.name}") for table in CALL_FEEDS
    }
    for batch_index in range(num_batches):
        for df, (table, path) in zip(
            timestamped_feeds, staging_paths.items(), strict=True
        ):
            df.where(f"{batch_index_expr} = {batch_index}").select(
                table.columns
            ).write.mode("append").parquet(path)
        start_job(
            *(
                read_parquet_stream(spark, path, table, files_per_batch=None)
                for table, path in staging_paths.items()
            )
        ).wait()
