"""Tests that models beat naive baselines on held-out data, avoid target leakage and handle small datasets."""

import logging
import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from fleetgauge.definitions import load_definition
from fleetgauge.models import (
    clustering,
    convergence,
    forecast,
    load_shapes,
    overload,
    queries,
    server_types,
)
from fleetgauge.models.evaluation import publish_with_metrics
from fleetgauge.models.features import PROFILE_FEATURES
from fleetgauge.schemas import METRICS, SERVER_TYPES, VOLUME_METRICS
from fleetgauge.sources.datasets import get_latest_reading_date, read_valid_readings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import timestamp_at, make_reading, silver, values, write_tables


@pytest.fixture(scope="module")
def readings(spark, sample_dir):
    return read_valid_readings(spark, sample_dir)


@pytest.fixture(scope="module")
def last_day(spark, sample_dir) -> date:
    return get_latest_reading_date(spark, sample_dir).item()


def inject_overload(readings_df, condition):
    overrides = {
        "cpu_usage": col("cpu_usage") * 0 + 99,
        "is_high_utilization": lit(True),
    }
    return readings_df.withColumns(
        {
            name: when(condition, override).otherwise(col(name))
            for name, override in overrides.items()
        }
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.cpu_forecast, "forecast_hours"),
        (queries.overload_risk, "overload_outcomes"),
        (queries.server_type_inference, "known_types"),
        (queries.workload_clusters, "server_profiles"),
    ],
)
def test_non_prediction_columns_match_sql_definition(
    spark, awkward_dir, concurrently, query, name
):
    def check(query, name):
        expected = run_sql(load_definition(name), awkward_dir)
        assert expected.num_rows
        assert_same_rows(
            query(spark, awkward_dir).select(expected.column_names), expected
        )

    concurrently(check)


def test_forecast_beats_mean_baseline_without_target_leakage(
    warehouse, readings, last_day
):
    forecast_df = publish_with_metrics(
        warehouse,
        "forecast",
        forecast.forecast_day(readings, last_day),
        forecast.forecast_errors,
    )
    forecast_pdf = forecast_df.toArrow().to_pandas()
    reported_metrics = warehouse.open("forecast").snapshot().marks
    mae, naive_mae = (
        (forecast_pdf[name] - forecast_pdf.actual_cpu).abs().mean()
        for name in ("forecast_cpu", "naive_cpu")
    )
    assert (
        len(forecast_pdf) > 400
        and forecast_pdf.forecast_cpu.between(0, 100).all()
        and mae < 0.75 * naive_mae
    )
    assert reported_metrics == pytest.approx(
        {
            "tested_hours": len(forecast_pdf),
            "forecast_error": mae,
            "naive_error": naive_mae,
        }
    )

    perturbed_df = forecast.forecast_day(
        inject_overload(readings, col("metric_date") == last_day), last_day
    )
    assert_same_rows(perturbed_df.drop("actual_cpu"), forecast_df.drop("actual_cpu"))


def test_forecast_captures_daily_seasonality_and_recent_level_shift(spark):
    def simulate_cpu(hour: int) -> float:
        return 20.0 + hour % 24 + (30 if hour >= 8 * 24 else 0)

    rows = [
        make_reading("a", timestamp_at(hours=hour), cpu_usage=simulate_cpu(hour))
        for hour in range(11 * 24)
    ]
    rows += [
        make_reading("young", timestamp_at(days=10, hours=-hour)) for hour in range(72)
    ]
    forecast_df = forecast.forecast_day(
        silver(spark, rows), timestamp_at(days=10).date()
    )
    assert values(forecast_df, "server_id", "forecast_cpu", "naive_cpu") == [
        ("a", 50.0 + hour, 37.5) for hour in range(24)
    ]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_overload_risk_beats_high_share_baseline_without_lookahead(
    warehouse, readings, last_day
):
    risk_df = publish_with_metrics(
        warehouse,
        "risks",
        overload.predict_overload_risk(readings, last_day),
        overload.ranking_quality,
    )
    risk_pdf = risk_df.toArrow().to_pandas()
    reported_metrics = warehouse.open("risks").snapshot().marks
    auc, naive_auc = (
        compute_roc_auc(risk_pdf[score_col], risk_pdf.next_overloaded)
        for score_col in ("risk", "high_share")
    )
    assert risk_pdf.risk.between(0, 1).all() and auc > max(0.85, naive_auc)
    assert reported_metrics == pytest.approx(
        {"risk_auc": auc, "high_share_auc": naive_auc}
    )

    is_afternoon = (col("metric_date") == last_day) & (col("hour_of_day") >= 12)
    perturbed_df = overload.predict_overload_risk(
        inject_overload(readings, is_afternoon), last_day
    )
    is_morning = expr(f"hour_start < TIMESTAMP'{last_day}T12:00:00Z'")
    assert_same_rows(
        *[
            df.where(is_morning).drop("next_overloaded")
            for df in (perturbed_df, risk_df)
        ]
    )


def test_server_types_are_inferred_accurately_from_load_metrics(readings):
    predictions_df = server_types.infer_server_types(readings)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    labeled_pdf = predictions_pdf.dropna()
    assert (
        predictions_pdf.predicted_type.isin(SERVER_TYPES).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    assert (
        len(labeled_pdf) > 100
        and (accuracy := (labeled_pdf.predicted_type == labeled_pdf.known_type).mean())
        > 0.95
    )
    assert server_types.held_out_accuracy(predictions_df)["accuracy"] == pytest.approx(
        accuracy
    )


def test_server_type_predictions_match_leave_one_out_lda(spark):
    rng = np.random.default_rng(6)
    labels = np.arange(30) % 3
    profiles = rng.uniform(1, 8, (30, 5)) + labels[:, np.newaxis]
    metrics = np.hstack([profiles[:, :2], np.expm1(profiles[:, 2:])])
    rows = [
        make_reading(
            f"{n:02}",
            server_type=SERVER_TYPES[labels[n]],
            **dict(zip(METRICS, metrics[n])),
        )
        for n in range(30)
    ]
    predictions = values(
        server_types.infer_server_types(silver(spark, rows)),
        "server_id",
        "predicted_type",
        "confidence",
    )

    for held_out_index, (_, predicted_type, confidence) in enumerate(predictions):
        train_profiles, train_labels = np.delete(
            profiles, held_out_index, axis=0
        ), np.delete(labels, held_out_index)
        means = np.array(
            [train_profiles[train_labels == label].mean(axis=0) for label in range(3)]
        )
        scatter = (train_profiles - means[train_labels]).T @ (
            train_profiles - means[train_labels]
        ) + np.diag(server_types.SMOOTHING)
        squared_distances = [
            delta @ np.linalg.solve(scatter / len(train_profiles), delta)
            for delta in profiles[held_out_index] - means
        ]
        class_scores = np.bincount(train_labels) * np.exp(
            -np.array(squared_distances) / 2
        )
        assert (predicted_type, confidence) == (
            SERVER_TYPES[class_scores.argmax()],
            pytest.approx(class_scores.max() / class_scores.sum()),
        )


def test_server_type_prediction_excludes_own_label(spark):
    rows = [make_reading(f"web-{n}", cpu_usage=10.0 + n) for n in range(3)]
    rows += [
        make_reading("only-cache", server_type="cache", cpu_usage=80.0),
        make_reading("only-cache", server_type="Web"),
    ]
    rows += [
        make_reading("both", server_type=server_type, cpu_usage=45.0, disk_io=math.inf)
        for server_type in ("web", "file")
    ]
    rows += [make_reading("blank", server_type=None, **dict.fromkeys(METRICS))]
    assert values(
        server_types.infer_server_types(silver(spark, rows)),
        "server_id",
        "known_type",
        "predicted_type",
    )[:4] == [
        ("blank", None, "web"),
        ("both", None, "cache"),
        ("only-cache", "cache", "web"),
        ("web-0", "web", "web"),
    ]


def test_workload_clusters_are_compact_converged_and_independent_of_partitioning(
    readings,
):
    clusters = clustering.cluster_workloads(readings).toArrow()
    servers_pdf = clusters.to_pandas()
    features = servers_pdf[list(PROFILE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(servers_pdf.cluster_number).mean()
    squared_distances = np.square(
        scaled_features.to_numpy()[:, np.newaxis] - centroids.to_numpy()
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.avg_cpu.is_monotonic_increasing
    )
    assert (
        squared_distances.argmin(axis=1) == servers_pdf.cluster_number
    ).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.35 * np.square(scaled_features.to_numpy()).sum()
    )
    assert_same_rows(clustering.cluster_workloads(readings.repartition(3)), clusters)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_cols = ["server_id", "server_type", "timestamp"]
    readings_pdf = (
        run_sql(load_definition("valid_readings"), data_dir)
        .select([*key_cols, *METRICS])
        .to_pandas()
    )
    readings_pdf[list(VOLUME_METRICS)] = np.log1p(readings_pdf[list(VOLUME_METRICS)])
    readings_pdf = readings_pdf.replace(np.inf, np.nan).dropna()
    for _, vectors in readings_pdf.groupby("server_type")[list(METRICS)]:
        if len(vectors) >= 100:
            centered = (vectors - vectors.mean()).to_numpy()
            precision_weighted = np.linalg.solve(
                vectors.cov() + 0.001 * np.eye(len(METRICS)), centered.T
            ).T
            readings_pdf.loc[vectors.index, "score"] = (
                centered * precision_weighted
            ).sum(axis=1)
    expected = readings_pdf[readings_pdf.score > 20.515].groupby(key_cols).score.max()

    actual = values(
        queries.multivariate_anomalies(spark, data_dir), *key_cols, "anomaly_score"
    )
    assert [row[:-1] for row in actual] == list(expected.index)
    assert actual and [row[-1] for row in actual] == pytest.approx(
        list(expected), rel=1e-9
    )


def test_anomalous_pattern_without_extreme_values_ranks_first(spark):
    rng = random.Random(5)

    def simulate_cpu(server: int, hour: int) -> float:
        if server == 3 and 100 <= hour < 106:
            return 30.0 + 30 * (hour % 2)
        return 45 + 20 * math.sin((hour + server) * math.tau / 24) + rng.gauss(0, 1)

    server_hours = [(server, hour) for server in range(12) for hour in range(200)]
    rows = [
        make_reading(
            str(server), timestamp_at(hours=hour), cpu_usage=simulate_cpu(server, hour)
        )
        for server, hour in server_hours
    ]
    rows[server_hours.index((7, 60))]["cpu_usage"] = 89.0
    ranked_df = load_shapes.rank_anomalous_windows(silver(spark, rows))
    first, second, *_ = values(
        ranked_df,
        "position",
        "server_id",
        "stretch_start",
        "has_high_reading",
        "anomaly_score",
    )
    assert (
        first[1] == "3"
        and timestamp_at(hours=96) < first[2] < timestamp_at(hours=104)
        and not first[3]
    )
    assert first[4] > 3 * second[4]


def test_anomalous_window_ranking_is_not_truncated(spark):
    rng, rows = random.Random(6), []
    for server in range(70):
        anomalous_cpu = {hour: rng.uniform(10, 80) for hour in range(50, 56)}
        rows += [
            make_reading(
                str(server),
                timestamp_at(hours=n),
                cpu_usage=anomalous_cpu.get(n, rng.gauss(45, 1)),
            )
            for n in range(200)
        ]
    ranked = values(
        load_shapes.rank_anomalous_windows(silver(spark, rows)),
        "position",
        "server_id",
        "stretch_start",
    )
    assert [position for position, *_ in ranked] == list(
        range(1, len(ranked) + 1)
    ) and len(ranked) > 500
    assert (
        len(
            {
                server
                for _, server, start in ranked[:90]
                if timestamp_at(hours=44) < start < timestamp_at(hours=56)
            }
        )
        == 70
    )


def test_training_converges_and_raises_at_iteration_limit(
    readings, last_day, caplog, monkeypatch
):
    with caplog.at_level(logging.INFO, convergence.__name__):
        load_shapes.rank_anomalous_windows(readings)
        overload.predict_overload_risk(readings, last_day)
    iterations = dict(
        record.args for record in caplog.records if record.name == convergence.__name__
    )
    assert (
        10 < iterations["k-means"] < 1000
        and 20 < iterations["logistic regression"] < 1000
    )

    for module in (convergence, overload):
        monkeypatch.setattr(module, "MAX_STEPS", 2)
    with pytest.raises(convergence.ConvergenceError):
        overload.predict_overload_risk(readings, last_day)


@pytest.mark.parametrize("hours", [0, 1, 100])
@pytest.mark.parametrize(
    "query",
    [
        queries.cpu_forecast,
        queries.overload_risk,
        queries.server_type_inference,
        queries.workload_clusters,
        queries.multivariate_anomalies,
        queries.unusual_load_patterns,
    ],
)
def test_models_handle_empty_input_and_single_constant_server(
    spark, tmp_path, concurrently, query, hours
):
    def check(query, hours):
        rows = [
            make_reading(timestamp=timestamp_at(hours=hour), server_type="gpu")
            for hour in range(hours)
        ]
        result_df = query(
            spark,
            write_tables(tmp_path / f"{query.__name__}-{hours}", raw_readings=rows),
        )
        assert result_df.drop("known_type").toArrow().to_pandas().notna().all(axis=None)

    concurrently(check)
