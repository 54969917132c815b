"""Tests for approximate aggregates and fitted models against exact results or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from haulbook.models.oddity import compute_anomaly_scores
from haulbook.models.production_forecast import evaluate_holdout_week
from haulbook.models.segments import cluster_equipment
from haulbook.queries import flags, fleet, models
from haulbook.queries import sql_parts as sql
from haulbook.sources.schemas import (
    CREW,
    EQUIPMENT,
    EXTRACTION_EVENT,
    LAB_SAMPLE,
    PUBLIC_HOLIDAYS,
)
from tests.support.builders import (
    DIMENSIONS,
    make_event,
    make_dataframe,
    sample,
    write_snapshot,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_records,
    collect_rows,
    run_with_schema_check,
    collect_sorted_rows,
)


def _query_single_row(data_dir, result_df, query):
    """Run `query` on the snapshot in DuckDB, with `result_df` registered as `result`, and return its only row."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    (row,) = connection.sql(query).fetchall()
    return row


def _train_test_split_sql(label_expr):
    return f"""CASE WHEN {label_expr} IS NULL OR event_time IS NULL THEN 'other'
                    WHEN event_time < '2025-06-01' THEN 'train' ELSE 'test' END AS role"""


def test_load_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    statement = """SELECT site_id, list(quantity_tonnes ORDER BY quantity_tonnes)
                   FROM extraction_event WHERE quantity_tonnes IS NOT NULL GROUP BY ROLLUP (site_id)"""
    loads_by_site = dict(connect_duckdb(data_dir).sql(statement).fetchall())
    rows = collect_rows(
        run_with_schema_check(flags.approx_load_percentiles, spark, data_dir)
    )
    assert {site: count for site, count, *_ in rows} == {
        site: len(loads) for site, loads in loads_by_site.items()
    }
    for site, count, *estimates in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert estimate in loads_by_site[site]
            assert (
                bisect_left(loads_by_site[site], estimate) <= (quantile + 0.005) * count
            )
            assert (
                bisect_right(loads_by_site[site], estimate)
                >= (quantile - 0.005) * count
            )


def test_active_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT site_id, day, count(*), count(DISTINCT equip_id), count(DISTINCT crew_id), count(DISTINCT recorded_by)
        FROM (SELECT DISTINCT site_id, CAST(event_time AS DATE) AS day FROM extraction_event)
        JOIN extraction_event USING (site_id) WHERE CAST(event_time AS DATE) BETWEEN day - 6 AND day
        GROUP BY ALL ORDER BY ALL""")
    result_df = run_with_schema_check(fleet.approx_active_counts, spark, data_dir)
    for estimated, expected in zip(
        collect_sorted_rows(result_df), exact_counts.fetchall(), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)


def test_crew_and_machine_factors(spark, data_dir):
    loads = [
        row
        for row in read_records(data_dir)[EXTRACTION_EVENT]
        if (row["quantity_tonnes"] or 0) > 0
    ]
    factors = {"crew_id": {row["crew_id"]: 1.0 for row in loads}}
    for key_column, other_column in [
        ("equip_id", "crew_id"),
        ("crew_id", "equip_id"),
    ] * 10:
        tonnes, expected = Counter(), Counter()
        for row in loads:
            tonnes[row[key_column]] += float(row["quantity_tonnes"])
            expected[row[key_column]] += factors[other_column][row[other_column]]
        factors[key_column] = {key: tonnes[key] / expected[key] for key in tonnes}

    assert_same_rows(
        run_with_schema_check(models.crew_machine_effects, spark, data_dir),
        [
            (kind, key, count, factors[key_column][key])
            for kind, key_column in [("machine", "equip_id"), ("crew", "crew_id")]
            for key, count in Counter(row[key_column] for row in loads).items()
        ],
    )


def test_learned_forecast_beats_weighted_mean_on_holdout_week(spark, sample_dir):
    error_sql = "SELECT sum(abs(predicted_tonnes - actual_tonnes)), sum(abs(baseline_tonnes - actual_tonnes)) FROM result"
    model_error, baseline_error = _query_single_row(
        sample_dir,
        run_with_schema_check(models.learned_production_forecast, spark, sample_dir),
        error_sql,
    )
    assert model_error <= baseline_error


def test_learned_forecast_is_robust_to_single_outlier_day(spark):
    days = [date(2025, 4, 1) + timedelta(days=offset) for offset in range(88)]
    tonnes = {day: 100 if day.weekday() < 5 else 60 for day in days} | {
        date(2025, 5, 13): 90_000
    }
    events = [
        make_event(event_id, tonnes[day], f"{day} 08:00")
        for event_id, day in enumerate(days)
    ]
    holdout_df = evaluate_holdout_week(
        make_dataframe(spark, EXTRACTION_EVENT, events),
        PUBLIC_HOLIDAYS.empty(spark),
        date(2025, 6, 21),
    )
    actual, predicted = zip(
        *collect_rows(
            holdout_df.selectExpr("CAST(actual_tonnes AS DOUBLE)", "predicted_tonnes")
        )
    )
    assert predicted == pytest.approx(actual, rel=0.02)


def test_holdout_week_includes_actuals_and_baseline_for_every_site(spark, awkward_dir):
    result_df = run_with_schema_check(
        models.learned_production_forecast, spark, awkward_dir
    )
    statement = f"""
        WITH training AS (SELECT * FROM {sql.weighed_totals()} WHERE report_date < '2025-06-21'),
        week AS (SELECT *, DATE '2025-06-20' + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date
                 FROM {sql.weighted_mean("training")})
        SELECT site_id, report_date AS forecast_date, coalesce(total_tonnes, 0) AS actual_tonnes,
               predicted_tonnes AS baseline_tonnes, true AS is_plausible
        FROM week LEFT JOIN {sql.weighed_totals()} USING (site_id, report_date)"""
    checked_df = result_df.selectExpr(
        "* EXCEPT (predicted_tonnes)",
        "predicted_tonnes BETWEEN 0 AND 1e9 AS is_plausible",
    )
    assert_matches_sql(checked_df, awkward_dir, statement)


def test_grade_model_halves_mae_of_mean_baseline(spark, sample_dir):
    mae_sql = """SELECT avg(abs(predicted_grade - assayed_grade)),
                       avg(abs((SELECT avg(assayed_grade) FROM result WHERE role = 'train') - assayed_grade))
                FROM result WHERE role = 'test'"""
    model_mae, baseline_mae = _query_single_row(
        sample_dir,
        run_with_schema_check(models.grade_model, spark, sample_dir),
        mae_sql,
    )
    assert model_mae <= 0.5 * baseline_mae


def test_load_model_beats_site_mean_baseline(spark, sample_dir):
    mae_sql = """
        SELECT avg(abs(expected_tonnes - tonnes)), avg(abs(coalesce(site_mean, overall_mean) - tonnes))
        FROM (SELECT role, expected_tonnes, result.quantity_tonnes AS tonnes,
                     avg(tonnes) FILTER (role = 'train') OVER (PARTITION BY site_id) AS site_mean,
                     avg(tonnes) FILTER (role = 'train') OVER () AS overall_mean
              FROM result JOIN extraction_event USING (event_id))
        WHERE role = 'test'"""
    model_mae, baseline_mae = _query_single_row(
        sample_dir,
        run_with_schema_check(models.expected_load_model, spark, sample_dir),
        mae_sql,
    )
    assert model_mae <= 0.9 * baseline_mae


def test_grade_model_assigns_split_and_in_range_prediction_to_every_event(
    spark, awkward_dir, tight_limits
):
    result_df = run_with_schema_check(models.grade_model, spark, awkward_dir)
    statement = f"""
        SELECT event_id, {_train_test_split_sql("sum(assay_grade)")},
               {sql.divide_half_up("sum(assay_grade)", "count(assay_grade)", 6, 4)} AS assayed_grade, true AS is_plausible
        FROM extraction_event LEFT JOIN lab_sample USING (event_id) GROUP BY event_id, event_time"""
    checked_df = result_df.selectExpr(
        "* EXCEPT (predicted_grade)",
        "predicted_grade BETWEEN 0 AND 100 AS is_plausible",
    )
    assert_matches_sql(checked_df, awkward_dir, statement)


def test_load_model_assigns_split_and_in_range_prediction_to_every_event(
    spark, awkward_dir, tight_limits
):
    result_df = run_with_schema_check(models.expected_load_model, spark, awkward_dir)
    statement = f"""
        SELECT event_id, {_train_test_split_sql("quantity_tonnes")}, quantity_tonnes, true AS is_plausible FROM extraction_event"""
    checked_df = result_df.selectExpr(
        "* EXCEPT (expected_tonnes)",
        "expected_tonnes BETWEEN 0 AND 1e9 AS is_plausible",
    )
    assert_matches_sql(checked_df, awkward_dir, statement)


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (models.grade_model, date(2025, 6, 1), ["event_id", "predicted_grade"]),
        (models.expected_load_model, date(2025, 6, 1), ["event_id", "expected_tonnes"]),
        (
            models.learned_production_forecast,
            date(2025, 6, 21),
            ["site_id", "forecast_date", "predicted_tonnes"],
        ),
    ],
    ids=["grade", "load", "production"],
)
def test_holdout_values_do_not_leak_into_model(
    spark, sample_dir, tmp_path, model, cutoff, columns
):
    records = read_records(sample_dir)
    event_times = {
        row["event_id"]: row["event_time"] for row in records[EXTRACTION_EVENT]
    }
    holdout_ids = {
        event_id
        for event_id, event_time in event_times.items()
        if not event_time or event_time.date() >= cutoff
    }
    for table, label_column in [
        (EXTRACTION_EVENT, "quantity_tonnes"),
        (LAB_SAMPLE, "assay_grade"),
    ]:
        for row in records[table]:
            if row["event_id"] in holdout_ids:
                row[label_column] = 77
    perturbed_df = model(spark, write_snapshot(tmp_path, records))
    assert_same_rows(
        perturbed_df.select(columns), collect_rows(model(spark, sample_dir), *columns)
    )


def test_four_clusters_explain_at_least_40_percent_of_variance(spark, data_dir):
    result_df = run_with_schema_check(models.equipment_segments, spark, data_dir)
    statement = """
        SELECT equip_id, count(DISTINCT CAST(event_time AS DATE)) AS active_days,
               count(*) / active_days AS loads_per_day, avg(quantity_tonnes) AS mean_load
        FROM extraction_event WHERE event_time IS NOT NULL AND quantity_tonnes IS NOT NULL GROUP BY 1"""
    assert_matches_sql(result_df.drop("segment"), data_dir, statement)

    machines = np.array(collect_rows(result_df))
    features = machines[:, 1:4] / machines[:, 1:4].std(axis=0)
    cluster_ids = machines[:, 4]
    within_cluster_variance = sum(
        features[cluster_ids == cluster_id].var(axis=0).sum()
        * np.mean(cluster_ids == cluster_id)
        for cluster_id in range(4)
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert within_cluster_variance <= 0.6 * features.var(axis=0).sum()


@pytest.mark.parametrize(
    "sizes", [[5], [5, 5, 5], [5, 5, 9], [5] * 30 + [5.001, 5.002, 900]]
)
def test_up_to_four_distinct_feature_vectors_each_get_own_cluster(spark, sizes):
    events_df = make_dataframe(
        spark,
        EXTRACTION_EVENT,
        [make_event(index, size, equip_id=index) for index, size in enumerate(sizes)],
    )
    assignments = set(
        collect_rows(cluster_equipment(events_df), "mean_load", "segment")
    )
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(sizes))
    )


def test_injected_anomalies_score_highest_and_report_main_aspect(spark):
    anomaly_overrides = {
        "weight": {"quantity_tonnes": 1000},
        "machine": {"site_id": 2},
        "crew": {"crew_id": 2},
        "hour": {"event_time": "2025-06-27 23:00"},
        "material": {"material_type": "salt"},
        "grade": {},
    }
    normal_events = [
        make_event(
            n,
            95 + n % 11,
            datetime(2025, 6, 27, 6 + n % 4),
            material_type=["tin", "Tin "][n % 2],
        )
        for n in range(200)
    ]
    anomalous_events = [
        row | overrides
        for row, overrides in zip(normal_events, anomaly_overrides.values())
    ]
    events = [
        *anomalous_events,
        *normal_events[len(anomalous_events) :],
        make_event(200, None, None),
    ]
    samples = [
        sample(event_id, event_id, 40 if event_id == 5 else 2 + event_id % 5 / 10)
        for event_id in range(60)
    ]
    tables = {
        EXTRACTION_EVENT: events,
        EQUIPMENT: DIMENSIONS[EQUIPMENT],
        CREW: DIMENSIONS[CREW],
        LAB_SAMPLE: samples,
    }

    scores_df = compute_anomaly_scores(
        *(make_dataframe(spark, table, records) for table, records in tables.items())
    )
    ranked = sorted(
        collect_rows(scores_df, "anomaly_score", "event_id", "main_aspect"),
        reverse=True,
    )
    assert sorted(row[1:] for row in ranked[:6]) == list(enumerate(anomaly_overrides))
    assert len(ranked) == len(events) and (0, 200, None) in ranked


def test_every_event_gets_one_finite_anomaly_score(spark, awkward_dir, tight_limits):
    scores_df = models.multivariate_anomaly_scores(spark, awkward_dir)
    checked_df = scores_df.selectExpr(
        "event_id", "anomaly_score BETWEEN 0 AND 1000 AS is_finite"
    )
    assert_matches_sql(
        checked_df,
        awkward_dir,
        "SELECT event_id, true AS is_finite FROM extraction_event",
    )
