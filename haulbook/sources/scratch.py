"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under `spark.checkpoint.dir`, setting it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(Folder(spark, configured_dir).uri + "/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage so that multiple consumers share one result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with SQL aggregates observed over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    checkpointed_df = pin(rows.observe(observation, *metric_exprs))
    return checkpointed_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed_df, metrics = materialize_with_metrics(rows, row_count="count(*)")
    return checkpointed_df, metrics["row_count"]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which allows column pruning on wide rows and gives Spark size statistics."""
    path = new_scratch_path(rows.sparkSession, "pinned")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
