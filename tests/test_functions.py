import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import DecimalType

from haulbook.functions.decimals import rounded_ratio
from haulbook.functions.text import normalize_label
from haulbook.functions.times import DayRange, seconds_between, time_sql
from haulbook.sources.schemas import TEXT
from haulbook.sources.tables import Field, Table
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows

DIVISION_INPUTS = Table(
    "quotients", (Field("top", DecimalType(38, 3)), Field("bottom", DecimalType(38, 3)))
)


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_avoids_double_rounding_for_high_precision_operands(
    spark, places
):
    rng = random.Random(places)
    just_under_half = Decimal(5 * 10**11 // 10**places) - Decimal("0.001")
    pairs = [
        (just_under_half, 10**12),
        (just_under_half + Decimal("0.001"), 10**12),
        (10**22, "0.003"),
    ]
    pairs += [
        (rng.randrange(-999, 999), rng.choice([2, 8, 16, 20_000, -40, 3]))
        for _ in range(200)
    ]
    df = make_dataframe(
        spark,
        DIVISION_INPUTS,
        [{"top": numerator, "bottom": denominator} for numerator, denominator in pairs],
    )

    for numerator, denominator, ratio in collect_rows(
        df.select("*", rounded_ratio("top", "bottom", DecimalType(32, places)))
    ):
        exact = Fraction(numerator) / Fraction(denominator) * 10**places
        assert Fraction(ratio) * 10**places == int(
            exact + Fraction(1 if exact > 0 else -1, 2)
        )


def test_rounded_ratio_is_null_for_zero_denominator(spark):
    assert collect_rows(
        spark.range(1).select(rounded_ratio("1", "id", DecimalType(5, 2)))
    ) == [(None,)]


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    elapsed_seconds = seconds_between(
        time_sql(datetime(2025, 3, 9)), time_sql(datetime(2025, 3, 9, 2, 30))
    )
    assert collect_rows(spark.range(1).select(elapsed_seconds)) == [(9000,)]


def test_normalize_label_lowercases_and_trims_only_spaces(spark):
    labels_df = make_dataframe(
        spark,
        Table("labels", (Field("text", TEXT),)),
        [{"text": t} for t in (" ÉTAIN ", "  ", "\tTin")],
    )
    assert collect_rows(labels_df.select(normalize_label("text"))) == [
        ("étain",),
        (None,),
        ("\ttin",),
    ]


def test_day_range_rejects_datetimes_and_reversed_bounds():
    with pytest.raises(TypeError):
        DayRange(first=datetime(2025, 6, 27, 8))
    with pytest.raises(ValueError):
        DayRange(date(2025, 6, 27), date(2025, 6, 26))
