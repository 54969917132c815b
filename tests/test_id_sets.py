import pytest

from haulbook.operators.id_sets import IdSet
from haulbook.session import BROADCAST_ROWS
from haulbook.sources.schemas import LAB_SAMPLE
from tests.support.builders import make_dataframe, sample, settings
from tests.support.compare import collect_sorted_rows

LOOKUP_IDS = [
    -(2**63),
    -1025,
    -1,
    0,
    63,
    64,
    1023,
    1024,
    *range(100, 1000, 30),
    2**63 - 1,
]
STORED_IDS = [None, *LOOKUP_IDS, *range(-1100, 1100), 2**63 - 2]


@pytest.mark.parametrize(
    "broadcast_rows",
    [0, 3, 30, 1000],
    ids=["shuffled", "hashed", "bitmap", "broadcast"],
)
def test_id_set_matches_same_rows_for_every_join_strategy(spark, broadcast_rows):
    samples_df = make_dataframe(
        spark,
        LAB_SAMPLE,
        [
            sample(sample_id, event_id, 1)
            for sample_id, event_id in enumerate(STORED_IDS)
        ],
    )
    ids_df = make_dataframe(
        spark, LAB_SAMPLE, [sample(1, event_id, 1) for event_id in [*LOOKUP_IDS, None]]
    ).select("event_id")
    expected = [
        (sample_id, event_id in LOOKUP_IDS)
        for sample_id, event_id in enumerate(STORED_IDS)
    ]
    with settings(spark, {BROADCAST_ROWS.setting: broadcast_rows}):
        id_set = IdSet("event_id", ids_df, len(LOOKUP_IDS) + 1)
        assert (
            collect_sorted_rows(id_set.mark(samples_df, "found"), "sample_id", "found")
            == expected
        )
        assert collect_sorted_rows(id_set.pick(samples_df), "sample_id") == [
            (sample_id,) for sample_id, found in expected if found
        ]
        assert collect_sorted_rows(id_set.omit(samples_df), "sample_id") == [
            (sample_id,) for sample_id, found in expected if not found
        ]
        joined_df = id_set.left_join(
            samples_df, ids_df.selectExpr("event_id", "true AS found")
        )
        assert collect_sorted_rows(joined_df, "sample_id", "found") == [
            (sample_id, found or None) for sample_id, found in expected
        ]
