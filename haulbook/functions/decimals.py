"""Exact decimal arithmetic. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

LOAD_TONNES = DecimalType(12, 3)
DAY_TONNES = DecimalType(14, 3)
TOTAL_TONNES = DecimalType(20, 3)
GRADE = DecimalType(6, 4)
MOISTURE = DecimalType(5, 2)
PERCENT = DecimalType(24, 2)

# The minimum scale Spark uses for the result of a decimal division.
_QUOTIENT_SCALE = 6


def rounded_ratio(numerator: str, denominator: str, result_type: DecimalType) -> Column:
    """Return the quotient rounded once, half away from zero, or null if the denominator is 0.

    Spark implicitly rounds a high-precision quotient to six places, and double rounding can be off by one in the
    last place. Subtracting the remainder first truncates the quotient to one digit beyond the result's scale.
    """
    if result_type.scale >= _QUOTIENT_SCALE:
        raise ValueError(f"cannot round exactly to {result_type.scale} places")
    scale_factor = f"{10 ** (result_type.scale + 1)}BD"
    scaled = f"(({numerator}) * {scale_factor})"
    divisible = f"{scaled} - try_mod({scaled}, {denominator})"
    return F.expr(
        f"CAST(try_divide({divisible}, ({denominator}) * {scale_factor}) AS {result_type.simpleString()})"
    )


def float_ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def sum_or_zero(expr: str, result_type: DecimalType = TOTAL_TONNES) -> Column:
    """Return an aggregate that sums the non-null values, defaulting to 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({expr}), 0) AS {result_type.simpleString()})")
