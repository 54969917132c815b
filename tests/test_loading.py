"""Test file loading against a line-by-line reference implementation."""

from itertools import product

from haulbook.plans import loading
from haulbook.queries import recording
from haulbook.queries.common import create_working_copy
from haulbook.sources.schemas import (
    AUDIT_LOG,
    CREW,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
    LOAD_LINE,
    RECORD_TABLES,
)
from tests.support.builders import DIMENSIONS, SATURDAY, write_snapshot
from tests.support.compare import assert_same_rows, read_records, run_with_schema_check
from tests.support.loads_by_hand import has_overflow, parse_payload, simulate_load


def _parse_load_lines(data_dir, table):
    """Map each line ID for `table` to its parsed row, or None if parsing fails or a value overflows."""
    lines = [
        line
        for line in read_records(data_dir)[LOAD_LINE]
        if line["table_name"] == table.name
    ]
    parsed = {line["line_id"]: parse_payload(table, line["payload"]) for line in lines}
    return {
        line_id: None if row is None or has_overflow(table, row) else row
        for line_id, row in parsed.items()
    }


def test_typed_scan(spark, data_dir):
    expected = [
        (line_id, row is not None, *map((row or {}).get, LAB_SAMPLE.columns))
        for line_id, row in _parse_load_lines(data_dir, LAB_SAMPLE).items()
    ]
    assert_same_rows(
        run_with_schema_check(recording.typed_scan, spark, data_dir), expected
    )


def test_staging_gives_only_omitted_times_the_clock(spark, data_dir):
    expected = [
        (
            line_id,
            *map(({"event_time": SATURDAY} | row).get, EXTRACTION_EVENT.columns[:-1]),
            "event_time" not in row,
        )
        for line_id, row in _parse_load_lines(data_dir, EXTRACTION_EVENT).items()
        if row is not None
    ]
    assert_same_rows(
        run_with_schema_check(recording.append_with_defaults, spark, data_dir), expected
    )


def test_bulk_load_stores_or_quarantines_every_line_once(spark, data_dir):
    records = read_records(data_dir)
    outcomes, expected_tables = simulate_load(records)
    lines = [(*line.values(), outcomes[line["line_id"]]) for line in records[LOAD_LINE]]
    snapshot, warehouse = create_working_copy(spark, data_dir)

    for _ in range(2):
        load = warehouse.run(
            loading.bulk_load, snapshot.read(LOAD_LINE), "june", SATURDAY, "ana"
        )
        assert_same_rows(
            load.outcomes,
            [
                (line_id, table_name, outcome)
                for line_id, table_name, _, outcome in lines
            ],
        )

    expected_quarantine = [("june", *line) for line in lines if line[-1] != "loaded"]
    assert_same_rows(warehouse.read(loading.LOAD_QUARANTINE), expected_quarantine)
    for table in RECORD_TABLES:
        assert_same_rows(
            warehouse.read(table),
            [row.values() for row in expected_tables[table].values()],
        )


def test_parses_numbers_exactly_and_allows_duplicate_json_keys(spark, tmp_path):
    ids = [
        "9007199254740993e0",
        "9007199254740993.5e0",
        "1e-400",
        "1200e-2",
        "1250E-2",
        "0.00e999999999",
        "-0e-7",
    ]
    ids += [
        "9.223372036854775807e18",
        "9.223372036854775808e18",
        "1e400",
        f"7.{'0' * 45}",
        f"8.{'0' * 45}1",
    ]
    decimals = [
        "1.00004999999999999999e0",
        f"1.0004{'9' * 45}",
        "10005e-4",
        "-5E-5",
        "1e-999999999",
        "9.999995e1",
    ]
    valid_foreign_keys = '"site_id": 1, "equip_id": 1, "crew_id": 1'
    payloads = [
        *(
            f'{{"sample_id": {literal}, "event_id": {literal}, {valid_foreign_keys}}}'
            for literal in ids
        ),
        *(
            f'{{"assay_grade": {literal}, "quantity_tonnes": {literal}}}'
            for literal in decimals
        ),
        f'{{"sample_id": 1, "event_id": 2, {valid_foreign_keys}, "note": "a", "note": {{"deep": 1, "deep": 2}}}}',
        '{"sample_id": "word", "sample_id": 3e0, "lab_technician": "1e5 \\" 2e5", "material_type": "1e5 \\\\"}',
    ]
    lines = [
        {"line_id": line_id, "table_name": table.name, "payload": payload}
        for line_id, (table, payload) in enumerate(
            product([LAB_SAMPLE, EXTRACTION_EVENT], payloads)
        )
    ]
    snapshot_dir = write_snapshot(tmp_path, {**DIMENSIONS, LOAD_LINE: lines})
    test_typed_scan(spark, snapshot_dir)
    test_staging_gives_only_omitted_times_the_clock(spark, snapshot_dir)
    test_bulk_load_stores_or_quarantines_every_line_once(spark, snapshot_dir)


def test_edge_case_load_file_covers_all_outcomes(awkward_dir):
    outcomes, _ = simulate_load(read_records(awkward_dir))
    assert len(set(outcomes.values())) == 8
