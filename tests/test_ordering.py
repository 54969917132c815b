"""Tests for the skew-safe operators against pure Python reference implementations."""

import random
from itertools import groupby

import pytest

from haulbook.operators.components import with_components
from haulbook.operators.numbering import assign_ids
from haulbook.operators.ordering import Ordering
from haulbook.operators.sequences import compute_order_statistics, with_descending_rank
from haulbook.sources.schemas import ID, TEXT
from haulbook.sources.tables import Field, Table
from tests.support.builders import make_dataframe
from tests.support.compare import assert_same_rows, collect_sorted_rows

READINGS = Table(
    "readings",
    (Field("id", ID), Field("owner", TEXT), Field("moment", ID), Field("value", ID)),
)

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture(scope="module")
def readings():
    """Return skewed rows: about half have a null `owner`, and half of those share the same `moment`."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "owner": rng.choice([None, None, "busy", f"rare {rng.randrange(80)}"]),
            "moment": rng.choice([500, 500, None, rng.randrange(1000)]),
            "value": rng.randrange(9) if rng.random() < 0.05 else None,
        }
        for row_id in range(2000)
    ]


def _group_by_owner(readings):
    sorted_rows = sorted(
        readings,
        key=lambda row: (
            row["owner"] or "",
            row["moment"] is not None,
            row["moment"] or 0,
        ),
    )
    return [
        list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row["owner"])
    ]


@pytest.mark.parametrize(
    "sampled_from", ["true", "false", "id < 100"], ids=["all", "none", "few"]
)
def test_running_values_are_exact_for_any_slice_boundaries(
    spark, readings, sampled_from
):
    df = make_dataframe(spark, READINGS, readings)
    ordering = Ordering.of(df.where(sampled_from), ["owner"], ["moment", "id"])
    result_df = ordering.previous(
        ordering.running_sums(df, total="value"), before="value"
    )

    expected = []
    for group_rows in _group_by_owner(readings):
        total, previous_value = 0, None
        for row in group_rows:
            total += row["value"] or 0
            expected.append((*row.values(), total, previous_value))
            previous_value = previous_value if row["value"] is None else row["value"]
    assert_same_rows(result_df, expected)


def test_only_hot_groups_are_split_and_slice_size_is_bounded(spark, readings):
    df = make_dataframe(spark, READINGS, readings)
    ordering = Ordering.of(df, ["owner"], ["moment", "id"])
    (max_slice_rows,) = (
        ordering.sliced(df)
        .groupBy("owner", "_slice")
        .count()
        .selectExpr("max(count)")
        .first()
    )
    assert len(ordering.hot_groups) == 2
    assert max_slice_rows < len(readings) / 12


def test_order_statistics(spark, readings):
    result_df = compute_order_statistics(
        make_dataframe(spark, READINGS, readings),
        ["owner"],
        "moment",
        low="1",
        middle="(n + 1) DIV 2",
    )
    expected = []
    for group_rows in _group_by_owner(readings):
        if moments := [
            row["moment"] for row in group_rows if row["moment"] is not None
        ]:
            expected.append(
                (
                    group_rows[0]["owner"],
                    len(moments),
                    moments[0],
                    moments[(len(moments) - 1) // 2],
                )
            )
    assert_same_rows(result_df, expected)


def test_descending_rank(spark, readings):
    non_null_rows = [row for row in readings if row["moment"] is not None]
    result_df = with_descending_rank(
        make_dataframe(spark, READINGS, non_null_rows), ["owner"], "moment", "rank"
    )
    expected = [
        (
            *row.values(),
            1 + sum(other["moment"] > row["moment"] for other in group_rows),
        )
        for group_rows in _group_by_owner(non_null_rows)
        for row in group_rows
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_assigned_ids_are_consecutive_for_any_partitioning(spark, readings, partitions):
    df = make_dataframe(spark, READINGS, readings).repartition(partitions)
    assignment = assign_ids(
        df, "new_id", 1000, ["moment", "id"], where="owner != 'busy'"
    )

    eligible_rows = [row for row in readings if row["owner"] not in (None, "busy")]
    eligible_rows.sort(
        key=lambda row: (row["moment"] is None, row["moment"], row["id"])
    )
    new_ids = {
        row["id"]: new_id for new_id, row in enumerate(eligible_rows, start=1000)
    }
    assert collect_sorted_rows(assignment.rows, "id", "new_id") == [
        (row["id"], new_ids.get(row["id"])) for row in readings
    ]
    assert (assignment.ids_used, assignment.highest_id) == (
        len(eligible_rows),
        999 + len(eligible_rows),
    )
    assert assignment.rows.rdd.getNumPartitions() > 1


def test_assign_ids_uses_no_ids_for_empty_input(spark):
    assert assign_ids(READINGS.empty(spark), "new_id", 1000, ["id"])[1:] == (0, 999)


def test_connected_components_are_labeled_by_min_vertex_id(spark):
    vertices = random.Random(2).sample(range(120), 120)
    paths = [vertices[:70], vertices[70:119], vertices[119:]]
    edges = [
        {"id": vertex, "owner": f"{path_id}:{position + offset}"}
        for path_id, path in enumerate(paths)
        for position, vertex in enumerate(path)
        for offset in (0, 1)
    ]
    components_df = with_components(
        make_dataframe(spark, READINGS, edges), "id", "owner"
    )
    assert dict(collect_sorted_rows(components_df, "id", "component")) == {
        vertex: min(path) for path in paths for vertex in path
    }
