"""Shared streaming utilities for reading file sources and committing each micro-batch exactly once.

A batch's writes and its batch id are committed atomically, so reprocessing a batch after a restart
is a no-op. The checkpoint is stored inside the warehouse, since neither is usable without the
other. No job sets a watermark, because late records must never be dropped.

Every job accepts a trigger interval `every`, such as "1 minute", to keep running. Without it, the job
processes the available data and stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.sources.files import Folder
from haulbook.sources.tables import Table
from haulbook.sources.warehouse import Transaction, Warehouse

BatchJob = Callable[[Transaction, DataFrame], object]

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream, using the declared schema of `table`.

    Each micro-batch reads up to `files_per_batch` whole files, oldest first. This preserves arrival order, and a
    statement contained in one file is never split across batches. With None, a batch reads all available files.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started streaming query."""

    query: StreamingQuery

    def wait(self) -> None:
        """Block until the query finishes or is stopped. Raise its exception if it fails."""
        self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()
        self.wait()


def seed(
    warehouse: Warehouse,
    state_table: Table,
    process_batch: BatchJob,
    read_history: Callable[[Transaction], DataFrame],
) -> None:
    """Run `process_batch` on the stored history as an initial batch, unless `state_table` has already been written.

    The check prevents a restart from loading the history twice, and skips streams that have already processed rows.
    """
    with warehouse.transaction() as tx:
        if not tx.written_in(state_table):
            process_batch(tx, read_history(tx))


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: BatchJob,
    every: str | None = None,
    mode: str = "append",
) -> RunningJob:
    """Start a query that runs `process_batch` on each micro-batch (the changed aggregate rows in `update` mode)."""
    # A micro-batch belongs to the stream's cloned session, where adaptive query execution may be disabled.
    # A union uses the session of its left operand, so this empty DataFrame rebinds it to the warehouse's session.
    empty_df = Table.like(name, stream).empty(warehouse.spark)
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/_streams/{name}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, the query gets a new id and its batch ids restart at 0.
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        batch_df.persist()
        try:
            row_count = batch_df.count()
            with warehouse.transaction() as tx:
                if tx.claim(f"stream:{name}", batch_id, query_id) and row_count:
                    process_batch(tx, empty_df.unionByName(batch_df))
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint.uri)
        .trigger(**trigger)
        .outputMode(mode)
    )
    return RunningJob(writer.foreachBatch(commit_batch).start())
