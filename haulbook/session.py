"""Spark session setup and row count thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Joins rely on adaptive query execution to handle skew. Unless forced, Spark does not split a skewed join
# whose output is then grouped or joined on the same key. A `load_line` payload may contain duplicate JSON keys.
# Concurrent output writers let a task rewrite stored files without sorting their rows by month.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuned for long-running, unattended jobs. The last two settings cut overhead on the many small plans a job builds.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class RowThreshold:
    """A session-configurable row count threshold for choosing between equivalent distributed plans."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_ROWS = RowThreshold("spark.haulbook.broadcastRows", 1_000_000)
MIN_SLICE_ROWS = RowThreshold("spark.haulbook.minSliceRows", 25_000)
FILE_ROWS = RowThreshold("spark.haulbook.fileRows", 4_000_000)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the library relies on, without overriding explicitly set values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one configured by `spark-submit`."""
    builder = SparkSession.builder.appName("haulbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
