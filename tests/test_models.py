"""Test sketches against exact results, and trained models against held-out days or injected faults."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from gaugehouse.catalog import render_sql
from gaugehouse.plans.geo.neighbours import estimate_silent_days
from gaugehouse.plans.models.anomalies import sensor_anomaly_scores
from gaugehouse.plans.models.climates import FEATURES, cluster_station_climates
from gaugehouse.plans.models.cycles import fit_daily_temperature_cycle
from gaugehouse.plans.models.predictions import (
    MODEL_ERRORS,
    forecast_next_day_temperature,
    impute_missing_humidity,
)
from gaugehouse.plans.models.sketches import (
    STATION_SKETCHES,
    approx_fetch_latency,
    approx_measurement_quantiles,
    approx_reporting_stations,
)
from gaugehouse.schemas import FACT_KEY, FACTS, STATIONS
from gaugehouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, rows, run, run_duckdb_query, write_table


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values):
    values = np.array(values, dtype=float)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= probability + 0.01
        assert (values <= estimate).mean() >= probability - 0.01


def rmse(estimates, actual) -> float:
    return math.sqrt(
        np.mean((np.array(estimates, dtype=float) - np.array(actual, dtype=float)) ** 2)
    )


def test_measurement_quantiles(spark, data_dir):
    exact_sql = render_sql("daily_measurement_values")
    actual = rows(approx_measurement_quantiles(spark, data_dir))
    for row, (*group, values) in zip(
        actual, rows(run_duckdb_query(exact_sql, data_dir)), strict=True
    ):
        assert list(row[:3]) == group
        assert_quantiles(row[3:], (0.05, 0.5, 0.95), values)


def test_fetch_latency(spark, data_dir):
    exact_sql = render_sql("hourly_reply_times")
    actual = rows(approx_fetch_latency(spark, data_dir))
    for row, (*group, values) in zip(
        actual, rows(run_duckdb_query(exact_sql, data_dir)), strict=True
    ):
        assert list(row[:5]) == group
        if values:
            assert_quantiles(row[5:], (0.5, 0.95), values)
        else:
            assert row[5:] == (None, None)


def test_reporting_stations(spark, data_dir):
    exact_sql = render_sql("daily_reporting_stations")
    days = rows(run_duckdb_query(exact_sql, data_dir))
    for row, (day, readings, stations) in zip(
        rows(approx_reporting_stations(spark, data_dir)), days, strict=True
    ):
        weekly_stations = {
            key
            for other_day, _, keys in days
            if 0 <= (day - other_day).days < 7
            for key in keys
        }
        assert row[:2] == (day, readings)
        assert row[2:] == pytest.approx(
            (len(stations), len(weekly_stations)), rel=0.05, abs=2
        )


def test_sketches_are_recomputed_only_for_changed_dates(spark, tmp_path):
    write_table(tmp_path, FACTS, [(1, "01-01"), (1, "01-02")])
    write_table(tmp_path / "more", FACTS, [(2, "01-02"), (3, "01-03")])
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    assert rows(run(approx_reporting_stations, warehouse)) == rows(
        run(approx_reporting_stations, warehouse)
    )
    warehouse.table(FACTS).append(Warehouse(spark, tmp_path / "more").read(FACTS))
    assert [row[1:] for row in rows(run(approx_reporting_stations, warehouse))] == [
        (1, 1, 1),
        (2, 2, 2),
        (1, 1, 3),
    ]
    assert rows(warehouse.read(STATION_SKETCHES), "facts_commit") == [(0,), (1,), (1,)]


def test_cycle_fit_equals_least_squares(spark, data_dir):
    series_sql = render_sql("well_spread_temperature_series")
    actual = rows(fit_daily_temperature_cycle(spark, data_dir))
    for row, (key, days, temperatures) in zip(
        actual, rows(run_duckdb_query(series_sql, data_dir)), strict=True
    ):
        angles = 2 * np.pi * np.array(days)
        design_matrix = np.column_stack(
            [np.ones(len(days)), days, np.cos(angles), np.sin(angles)]
        )
        coeffs = np.linalg.lstsq(design_matrix, temperatures)[0]
        expected = (
            key,
            len(days),
            coeffs[1],
            math.hypot(*coeffs[2:]),
            rmse(design_matrix @ coeffs, temperatures),
        )
        assert row == pytest.approx(expected, rel=0, abs=1e-7)


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    warehouse = Warehouse(spark, medium_dir)
    forecasts = run(forecast_next_day_temperature, warehouse).toArrow()
    day_pairs_sql = render_sql("consecutive_daily_means")
    assert_same_rows(
        forecasts.drop_columns("forecast"), run_duckdb_query(day_pairs_sql, medium_dir)
    )
    error, baseline = (
        rmse(forecasts[name], forecasts["actual"])
        for name in ("forecast", "previous_mean")
    )
    assert error < 0.8 * baseline
    assert rows(warehouse.read(MODEL_ERRORS), "rmse", "baseline_rmse") == [
        pytest.approx((error, baseline))
    ]


def test_humidity_imputation_beats_station_mean(spark, medium_dir):
    warehouse = Warehouse(spark, medium_dir)
    estimates = run(impute_missing_humidity, warehouse).toArrow()
    baselines_sql = render_sql("humidity_baselines")
    baselines = run_duckdb_query(baselines_sql, medium_dir)
    assert_same_rows(
        estimates.drop_columns("estimated_humidity"), baselines.drop_columns("baseline")
    )
    assert all(
        0 <= value <= 100 for value in estimates["estimated_humidity"].to_pylist()
    )
    error, baseline = (
        rmse(table.drop_null()[3], table.drop_null()["humidity"])
        for table in (estimates, baselines)
    )
    assert error < 0.7 * baseline
    assert rows(warehouse.read(MODEL_ERRORS), "rmse", "baseline_rmse") == [
        pytest.approx((error, baseline))
    ]


def test_models_have_no_target_leakage(spark, small_dir, tmp_path):
    def write_perturbed_facts(column: str, since: str):
        replace_expr = f"if(observation_timestamp >= '{since}', {column} / 2, {column}) AS {column}"
        facts = run_duckdb_query(
            f"SELECT * REPLACE ({replace_expr}) FROM fact_observation", small_dir
        )
        write_table(tmp_path / column, FACTS, rows(facts))
        return tmp_path / column

    def collect_forecasts(input_dir):
        early_df = forecast_next_day_temperature(spark, input_dir).where(
            "forecast_date <= '2024-01-25'"
        )
        return rows(early_df, "station_sk", "forecast_date", "forecast")

    def collect_estimates(input_dir):
        return rows(
            impute_missing_humidity(spark, input_dir), *FACT_KEY, "estimated_humidity"
        )

    assert (
        collect_forecasts(write_perturbed_facts("temperature", "2024-01-25"))
        == collect_forecasts(small_dir)
        != []
    )
    assert (
        collect_estimates(write_perturbed_facts("humidity", "2024-01-22"))
        == collect_estimates(small_dir)
        != []
    )


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    write_table(tmp_path, FACTS, [(1, "01-25", 4), (1, "01-26", 6)])
    assert rows(forecast_next_day_temperature(spark, tmp_path), "forecast") == [(4,)]
    assert rows(impute_missing_humidity(spark, tmp_path), "estimated_humidity") == [
        (50,),
        (50,),
    ]


def test_climate_clusters_are_converged_compact_and_deterministic(
    spark, data_dir, setting
):
    clustered = cluster_station_climates(spark, data_dir).toArrow()
    features_sql = render_sql("station_climates")
    assert_same_rows(
        clustered.drop_columns("cluster_id"),
        run_duckdb_query(features_sql, data_dir).drop_null(),
    )

    points, labels = np.column_stack([clustered[name] for name in FEATURES]), np.array(
        clustered["cluster_id"]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    sq_distances = np.column_stack(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert sq_distances[np.arange(len(labels)), labels].sum() <= 0.6 * (points**2).sum()

    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(cluster_station_climates(spark, data_dir), clustered)


def test_few_distinct_climates_get_separate_clusters(spark, tmp_path):
    write_table(tmp_path, FACTS, [(key, "01-25", key % 3, 5, 50) for key in range(7)])
    assert rows(
        cluster_station_climates(spark, tmp_path), "station_sk", "cluster_id"
    ) == [(n, n % 3) for n in range(7)]


def test_injected_faults_rank_first_and_regional_cold_snap_is_not_flagged(
    spark, tmp_path
):
    rng = random.Random(5)

    def simulate(station: int, day: int, hour: int) -> float:
        true_temp = (
            10
            + 4 * math.sin(hour / 24 * 2 * math.pi)
            - 15 * (day == 12)
            + rng.gauss(0, 0.3)
        )
        faulty_temps = {
            (1, 5): true_temp + 9,
            (2, 8): 10,
            (3, 15): true_temp + 50 * (hour == 6),
        }
        return (
            true_temp * 1.8 + 32
            if station == 0
            else faulty_temps.get((station, day), true_temp)
        )

    write_table(
        tmp_path,
        STATIONS,
        [(key, f"S{key}", None, None, 45 + key / 20, 7) for key in range(9)],
    )
    grid = [
        (key, day, hour)
        for key in range(9)
        for day in range(1, 21)
        for hour in range(0, 24, 2)
    ]
    write_table(
        tmp_path,
        FACTS,
        [
            (k, at(f"01-{d:02}") + timedelta(hours=h), simulate(k, d, h))
            for k, d, h in grid
        ],
    )

    scores = sensor_anomaly_scores(spark, tmp_path).collect()
    suspects = {
        (row.station_sk, row.observation_date.day): row.signal
        for row in scores
        if row.suspect
    }
    assert suspects == {(0, day): "bias" for day in range(1, 21)} | {
        (1, 5): "shift",
        (2, 8): "flat",
        (3, 15): "spiky",
    }
    assert all(
        row.anomaly_rank == 1 + sum(o.anomaly_score > row.anomaly_score for o in scores)
        for row in scores
    )


def test_anomaly_scores_are_uncapped_and_longer_flatline_ranks_higher(
    spark, tmp_path, cut_series
):
    def simulate(day: int, hour: int) -> float:
        return {3: 900 + hour / 4, 4: 500 + hour / 4, 5: 10, 6: 10}.get(
            day, 10 + hour / 4 + day / 100
        )

    write_table(tmp_path, STATIONS, [(1, "A")])
    hours = [
        (day, hour) for day in range(1, 31) for hour in range(13 if day == 6 else 24)
    ]
    write_table(
        tmp_path,
        FACTS,
        [(1, f"01-{day:02} {hour:02}:00", simulate(day, hour)) for day, hour in hours],
    )
    ranked = rows(
        sensor_anomaly_scores(spark, tmp_path),
        "anomaly_rank",
        "observation_date",
        "anomaly_score",
    )
    assert [(rank, day.day) for rank, day, _ in ranked[:4]] == [
        (1, 3),
        (2, 4),
        (3, 5),
        (4, 6),
    ]
    assert ranked[1][2] > 100
    assert all(
        rank == 1 + sum(other > score for *_, other in ranked)
        for rank, _, score in ranked
    )


def test_clustering_raises_when_not_converged(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("gaugehouse.plans.models.climates.ITERATION_BUDGETS", (1, 2))
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_station_climates(spark, medium_dir)


def test_neighbour_imputation_beats_station_mean_on_held_out_days(
    spark, medium_dir, tmp_path
):
    is_held_out = "day(observation_timestamp) % 7 = station_sk % 7"
    write_table(
        tmp_path, STATIONS, rows(run_duckdb_query("FROM dim_station", medium_dir))
    )
    write_table(
        tmp_path,
        FACTS,
        rows(
            run_duckdb_query(
                f"FROM fact_observation WHERE NOT {is_held_out}", medium_dir
            )
        ),
    )
    means_sql = render_sql("daily_mean_temperatures")
    truth = {row[:2]: row[2:] for row in rows(run_duckdb_query(means_sql, medium_dir))}
    samples = [
        (row[3], *truth[row[:2]])
        for row in rows(estimate_silent_days(spark, tmp_path))
        if row[:2] in truth
    ]
    estimates, actual, station_means = zip(*samples)
    assert len(samples) > 500
    assert rmse(estimates, actual) < 0.7 * rmse(station_means, actual)
