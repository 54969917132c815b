"""Tests for how much historical data a batch scans and shuffles, including work done before checkpoints."""

import re

import pytest
from haulbook.operators.lookups import BatchIds
from haulbook.operators.ordering import Ordering
from haulbook.session import BROADCAST_ROWS, MIN_SLICE_ROWS
from haulbook.sources import schemas
from tests.support.builders import change, make_dataframe, request, sample, settings
from tests.support.compare import collect_sorted_rows


def _get_scan_shuffle_flags(plans, table):
    """Yield, for each scan of `table`, whether its rows are shuffled before a broadcast join filters them."""
    for lines in map(str.splitlines, plans):
        depths = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
        for index, line in enumerate(lines):
            if "FileScan" in line and f"/{table.name}" in line:
                ancestors = [
                    lines[i]
                    for i in reversed(range(index))
                    if depths[i] < min(depths[i + 1 : index + 1])
                ]
                nearest = re.search("BroadcastHashJoin|Exchange", "\n".join(ancestors))
                yield bool(nearest) and nearest[0] == "Exchange"


@pytest.mark.parametrize("broadcast_rows", [0, 3, 1000])
def test_batch_ids_select_same_rows_for_any_broadcast_threshold(spark, broadcast_rows):
    lookup_ids = [-(2**63), *range(0, 3000, 100), 2**63 - 1]
    batch_df = make_dataframe(
        spark,
        schemas.LAB_SAMPLE,
        [sample(1, event_id, 1) for event_id in [*lookup_ids, *lookup_ids, None]],
    )
    events_df = spark.range(-50, 2000).toDF("event_id")
    with settings(spark, {BROADCAST_ROWS.setting: broadcast_rows}):
        assert collect_sorted_rows(
            BatchIds.of(batch_df, "event_id").pick(events_df)
        ) == [(n,) for n in range(0, 2000, 100)]


def test_batch_id_ranges_exclude_large_gaps(spark):
    batch_ids = BatchIds.of(
        spark.range(300).selectExpr("id % 3 * 1000000 + id DIV 3 AS event_id"),
        "event_id",
    )
    assert batch_ids.ranges == [
        (start, start + 99) for start in (0, 1_000_000, 2_000_000)
    ]


def test_per_group_values_join_to_every_slice_without_reshuffling_input(spark):
    df = spark.range(400).selectExpr(
        "IF(id < 390, id % 2, nullif(id, 399)) AS site_id", "id"
    )
    opening_values_df = spark.range(395).selectExpr(
        "id AS site_id", "id * 10 AS opening"
    )
    with settings(
        spark, {MIN_SLICE_ROWS.setting: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        ordering = Ordering.of(df, ["site_id"], ["id"])
        baseline_df, joined_df = (
            ordering.running_sums(df, per_group_df, total="id")
            for per_group_df in (None, opening_values_df)
        )
        shuffle_counts = [
            result_df._jdf.queryExecution().toString().count("Exchange hash")
            for result_df in (baseline_df, joined_df)
        ]
        assert (
            len(ordering.hot_groups) == 2 and shuffle_counts[1] == shuffle_counts[0] + 1
        )
        expected = [
            (*row, row[0] * 10 if row[0] in range(395) else None)
            for row in collect_sorted_rows(baseline_df)
        ]
        assert (
            collect_sorted_rows(joined_df, *baseline_df.columns, "opening") == expected
        )
