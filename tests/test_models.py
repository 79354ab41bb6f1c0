"""Test that the models beat naive baselines on holdout data, avoid leakage and handle empty input."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.jobs import JOBS
from kerbflow.models.full_chance import FullProbabilityModel, score_feed
from kerbflow.models.peak_forecast import predict_holdout
from kerbflow.models.sensor_faults import score_sensor_faults
from kerbflow.operators.reports import complete_reports
from kerbflow.plans.quality.sensor_health import compute_sensor_health
from kerbflow.sources.tables import read_table, read_hourly_peaks
from kerbflow.streaming.deployment import Deployment
from kerbflow.workspace import checkpoint_dataframe
from tests.support.comparing import (
    assert_results_equal,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    create_isolated_session,
    side_by_side,
)
from tests.support.tables import at, make_reading, record, write_tables

# Maps each model job to the reference query for its columns that don't depend on training.
FIXED_COLUMNS = {
    "carpark_profile_clusters": "working_day_profiles",
    "occupancy_forecast": "held_out_hours",
    "full_carpark_scoring_stream": "scored_outcomes",
    "sensor_fault_classifier": "sensor_verdicts",
}
CARPARK = (1, "one", "north", 10, 0.0, 0.0)


def _make_total_record(hour: int, occupancy: int):
    event_time = at(hours=hour)
    message = {
        "carparkID": 1,
        "event-time": event_time.isoformat(),
        "slotOccupancy": occupancy,
    }
    return record(json.dumps(message), event_time)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, empty_dir):
    def run_job(job, case):
        data_dir = {"awkward": awkward_dir, "empty": empty_dir}[case]
        result = JOBS[job](
            create_isolated_session(spark, LARGE_SCALE_CONF), data_dir
        ).toArrow()
        return result, run_reference_query(data_dir, FIXED_COLUMNS[job])

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("case", ["awkward", "empty"])
@pytest.mark.parametrize("job", FIXED_COLUMNS)
def test_model_returns_finite_predictions_for_expected_rows(
    request, results, job, case
):
    actual, expected = results[request.node.name].result()
    fixed_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert_results_equal(actual.select(fixed_columns), expected.select(fixed_columns))
    assert np.isfinite(actual.drop_columns(fixed_columns).to_pandas()).all(axis=None)


def test_clustering_explains_at_least_half_of_profile_variance(spark, sample_dir):
    clusters = JOBS["carpark_profile_clusters"](spark, sample_dir).toPandas()
    reference = (
        run_reference_query(sample_dir, "working_day_profiles")
        .to_pandas()
        .set_index("carpark_id")
    )
    profiles = np.stack(reference.profile[clusters.carpark_id].to_numpy())
    cluster_ids = np.unique(clusters.cluster_id)
    centroids = np.stack(
        [
            profiles[clusters.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters)), np.searchsorted(cluster_ids, clusters.cluster_id)
    ]

    assert len(cluster_ids) <= 4
    assert (clusters.groupby("cluster_id").carpark_id.min() == cluster_ids).all()
    np.testing.assert_allclose(
        clusters.squared_distance, assigned_sq_distances, atol=1e-9
    )
    assert (
        assigned_sq_distances.sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_forecast_beats_previous_hour_baseline(spark, sample_dir, capsys):
    forecast = JOBS["occupancy_forecast"](spark, sample_dir).toPandas()
    model_mae = (forecast.predicted_peak - forecast.actual_peak).abs().mean()
    baseline_mae = (forecast.previous_peak - forecast.actual_peak).abs().mean()
    assert (forecast.predicted_peak >= 0).all()
    assert model_mae <= 0.75 * baseline_mae
    assert "previous_hour" in capsys.readouterr().out


def test_forecast_has_no_leakage_from_target_or_future_hours(spark, sample_dir):
    peaks_df = checkpoint_dataframe(read_hourly_peaks(spark, sample_dir))
    carparks_df = read_table(spark, sample_dir, "carparks")
    [(last_hour,)] = collect_sorted_rows(peaks_df.agg(F.max("hour_start")))
    hour = F.col("hour_start")
    cutoff = F.lit(last_hour - timedelta(days=3))
    masked_peaks_df = peaks_df.withColumn(
        "peak", F.when(hour < cutoff, F.col("peak")).otherwise(0)
    )
    expected_df, actual_df = (
        predict_holdout(df, carparks_df).where(hour <= cutoff).drop("actual_peak")
        for df in (peaks_df, masked_peaks_df)
    )
    assert_results_equal(actual_df, expected_df)


def test_full_probability_beats_persistence_baseline(spark, sample_dir):
    scores = JOBS["full_carpark_scoring_stream"](spark, sample_dir).toPandas()
    outcomes = (
        run_reference_query(sample_dir, "scored_outcomes").drop_null().to_pandas()
    )
    labelled = outcomes.merge(scores[["partition_no", "record_offset", "full_chance"]])
    assert scores.full_chance.between(0, 1).all()
    assert labelled.was_full.sum() >= 100
    brier_score = ((labelled.full_chance - labelled.was_full) ** 2).mean()
    assert brier_score <= 0.85 * (labelled.is_full_now != labelled.was_full).mean()


def test_saved_model_scores_each_total_once_across_restarts(spark, tmp_path):
    history = [
        _make_total_record(hour, 10 if 8 <= hour % 24 < 12 else 2)
        for hour in range(-96, 0)
    ]
    training_dir = write_tables(
        tmp_path / "past", feed_records=history, carparks=[CARPARK]
    )
    reports_df = complete_reports(read_table(spark, training_dir, "feed_records"))
    FullProbabilityModel.train(
        reports_df, read_table(spark, training_dir, "carparks")
    ).save(f"{tmp_path}/model")

    write_tables(tmp_path / "live", carparks=[CARPARK])
    for hour in (2, 7):
        live_dir = write_tables(
            tmp_path / "live", feed_records=[_make_total_record(hour, 2)]
        )
        scores_df = score_feed(
            spark, live_dir, f"{tmp_path}/model", Deployment(f"{tmp_path}/run")
        )
    (_, night_score), (_, pre_peak_score) = collect_sorted_rows(
        scores_df.select("report_time", "full_chance")
    )
    assert night_score < 0.1
    assert pre_peak_score > 0.9


def test_fault_scores_reach_holdout_auc_without_label_or_id_leakage(spark, large_dir):
    health_df = checkpoint_dataframe(
        compute_sensor_health(read_table(spark, large_dir, "lane1_records"))
    )
    checks_df = read_table(spark, large_dir, "sensor_checks")
    scores_df = score_sensor_faults(health_df, checks_df)
    holdout = scores_df.where("data_split = 'test'").toPandas()
    faulty_scores, healthy_scores = (
        holdout.fault_score[holdout.faulty == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(faulty_scores), len(healthy_scores)) >= 30
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.85

    flipped_labels_df = checks_df.withColumn(
        "faulty", F.col("faulty") != (F.col("check_id") % 3 == 0)
    )
    assert_results_equal(
        score_sensor_faults(health_df, flipped_labels_df).drop("faulty"),
        scores_df.drop("faulty"),
    )

    def reverse_node_ids(df):
        return df.withColumn("node_id", F.reverse("node_id")).repartition(5)

    assert_results_equal(
        reverse_node_ids(
            score_sensor_faults(
                reverse_node_ids(health_df), reverse_node_ids(checks_df)
            )
        ),
        scores_df,
    )


def test_models_return_fallback_predictions_without_enough_training_data(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feed_records=[_make_total_record(0, 4), _make_total_record(1, 12)],
        carparks=[CARPARK],
        lane1_records=[make_reading("a", 1, at()), make_reading("b", 1, at())],
        sensor_checks=[(1, "a", at(), True, None), (3, "b", at(), False, None)],
    )

    def collect_predictions(job: str, column: str) -> list[float]:
        return [
            prediction
            for (prediction,) in collect_sorted_rows(
                JOBS[job](spark, data_dir).select(column)
            )
        ]

    assert collect_predictions("occupancy_forecast", "predicted_peak") == [4]
    assert collect_predictions("full_carpark_scoring_stream", "full_chance") == [
        0.5,
        0.5,
    ]
    assert collect_predictions("sensor_fault_classifier", "fault_score") == [0.5, 0.5]


def test_full_probability_is_near_zero_for_never_full_carpark(spark, tmp_path):
    totals = [_make_total_record(hour, 3) for hour in range(9 * 24)]
    data_dir = write_tables(tmp_path, feed_records=totals, carparks=[CARPARK])
    scores_df = JOBS["full_carpark_scoring_stream"](spark, data_dir)
    assert scores_df.agg(F.max("full_chance")).first()[0] < 0.01
