from decimal import Decimal

from pyspark.sql import functions as F

from haulbook.operators.edits import conform_to_schema, replace_slice, update_matching
from haulbook.sources.schemas import EXTRACTION_EVENT, EXTRACTION_REQUEST
from tests.support.builders import SATURDAY, make_event, make_dataframe, request
from tests.support.compare import collect_sorted_rows


def test_conform_to_schema_defaults_missing_columns_and_preserves_explicit_nulls(spark):
    requests_df = make_dataframe(
        spark,
        EXTRACTION_REQUEST,
        [request(1, "1.0005", event_time=None, material_type="")],
    )
    conformed_df = conform_to_schema(requests_df, EXTRACTION_EVENT, SATURDAY)
    conformed_df = conformed_df.union(
        conform_to_schema(
            requests_df.drop("event_time", "quantity_tonnes"),
            EXTRACTION_EVENT,
            SATURDAY,
        )
    )
    assert collect_sorted_rows(
        conformed_df, "event_time", "quantity_tonnes", "material_type", "recorded_at"
    ) == [
        (None, Decimal("1.001"), None, SATURDAY),
        (SATURDAY, None, None, SATURDAY),
    ]


def test_replace_slice_with_empty_input_deletes_matches_and_keeps_nulls(spark):
    events_df = make_dataframe(
        spark,
        EXTRACTION_EVENT,
        [make_event(1, 10), make_event(2, 99), make_event(3, None)],
    )
    remaining_df = replace_slice(
        events_df, EXTRACTION_EVENT.empty(spark), F.expr("quantity_tonnes > 50")
    )
    assert collect_sorted_rows(remaining_df, "event_id") == [(1,), (3,)]


def test_update_matching_writes_nulls_and_never_inserts(spark):
    events_df = make_dataframe(
        spark, EXTRACTION_EVENT, [make_event(1, 10), make_event(2, 20)]
    )
    updates_df = make_dataframe(
        spark, EXTRACTION_EVENT, [make_event(1, None, site_id=2), make_event(3, 30)]
    )
    result_df = update_matching(
        events_df, updates_df, ["event_id"], ["quantity_tonnes"]
    )
    assert collect_sorted_rows(
        result_df, "event_id", "site_id", "quantity_tonnes", "updated"
    ) == [
        (1, 1, None, True),
        (2, 1, 20, False),
    ]
