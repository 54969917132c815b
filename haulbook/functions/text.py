"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(column: str) -> Column:
    """Trim and lowercase a manually entered label, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({column})), '')")
