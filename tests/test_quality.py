from haulbook.operators.edits import union_all
from haulbook.operators.quality import check_ranges, check_table, check_types
from haulbook.sources.schemas import (
    EXTRACTION_EVENT,
    LAB_SAMPLE,
    PRODUCTION_DAILY,
    SAMPLE_DELIVERY,
)
from tests.support.builders import DIMENSIONS, make_event, make_dataframe, sample
from tests.support.compare import collect_sorted_rows


def test_grade_of_100_is_in_range_but_overflows(spark):
    deliveries_df = make_dataframe(
        spark,
        SAMPLE_DELIVERY,
        [sample(1, 1, "99.9999"), sample(2, 1, 100), sample(3, 1, -1)],
    )
    assert collect_sorted_rows(
        check_types(deliveries_df, SAMPLE_DELIVERY, LAB_SAMPLE), "row_key", "rule"
    ) == [(2, "overflow")]
    assert collect_sorted_rows(
        check_ranges(deliveries_df, SAMPLE_DELIVERY, LAB_SAMPLE), "row_key", "rule"
    ) == [(3, "range")]


def test_check_table_reports_violations_of_every_constraint_type(spark):
    records = {
        **DIMENSIONS,
        EXTRACTION_EVENT: [
            make_event(1, None, None, material_type="é" * 25),
            make_event(2, -1, crew_id=None),
            make_event(3, 1, equip_id=9, material_type="é" * 26),
        ],
        PRODUCTION_DAILY: [
            {"report_date": "2025-06-27", "site_id": site} for site in (1, 1, 9)
        ],
    }
    violations_df = union_all(
        check_table(
            table,
            lambda source_table: make_dataframe(
                spark, source_table, records[source_table]
            ),
        )
        for table in (EXTRACTION_EVENT, PRODUCTION_DAILY)
    )
    assert collect_sorted_rows(violations_df) == [
        ("extraction_event", "2", "not_null", "crew_id"),
        ("extraction_event", "2", "range", "quantity_tonnes"),
        ("extraction_event", "3", "foreign_key", "equip_id"),
        ("extraction_event", "3", "length", "material_type"),
        ("production_daily", "2025-06-27,1", "primary_key", "report_date,site_id"),
        ("production_daily", "2025-06-27,9", "foreign_key", "site_id"),
    ]
