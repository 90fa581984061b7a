"""Test neighbour searches against brute-force results for densely clustered stations."""

import random

import pytest
from pyspark.sql import functions as F

from gaugehouse.catalog import load_equivalent_sql, jobs
from gaugehouse.operators import spatial
from gaugehouse.operators.spatial import (
    find_nearest_neighbours,
    to_station_points,
    collect_values_within_radius,
)
from gaugehouse.schemas import FACTS, STATIONS
from tests.support import assert_same_rows, run_duckdb_query, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(4)

    def make_cluster(
        count: int, latitude: float, longitude: float, spread_deg: float
    ) -> list[tuple]:
        return [
            (
                latitude + rng.uniform(0, spread_deg),
                longitude + rng.uniform(0, spread_deg),
            )
            for _ in range(count)
        ]

    points = [
        *make_cluster(300, 0, 0, 0),
        *make_cluster(60, 10, 10, 0.00003),
        *make_cluster(200, 11, 10, 0.000008),
        *make_cluster(200, 12, 10, 0.0001),
        # Two dense clusters about 5 km apart, and a third about 50 km from the first.
        *make_cluster(150, 40, 20, 0.0005),
        *make_cluster(150, 40.0454, 20, 0.0005),
        *make_cluster(150, 40.4497, 20, 0.0005),
        *make_cluster(200, 39.5, 19.5, 1),
        *make_cluster(40, -90, -90, 180),
    ]
    rng.shuffle(points)
    output_dir = tmp_path_factory.mktemp("crowded")
    write_table(
        output_dir,
        STATIONS,
        [(key, f"S{key}", None, None, *point) for key, point in enumerate(points)],
    )
    temperatures = (rng.randrange(-150, 150) / rng.choice([1, 100]) for _ in points)
    write_table(
        output_dir,
        FACTS,
        [(key, "01-25", temperature) for key, temperature in enumerate(temperatures)],
    )
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "neighbour_temperature_check",
        "temperature_grid",
        "colocated_station_groups",
    ],
)
def test_spatial_jobs_match_brute_force_on_dense_clusters(spark, crowded_dir, name):
    assert_same_rows(
        jobs()[name](spark, crowded_dir),
        run_duckdb_query(load_equivalent_sql()[name], crowded_dir),
    )


def test_nearest_neighbour_search_finds_antipodal_stations(spark, tmp_path):
    write_table(
        tmp_path, STATIONS, [(1, "A", None, None, 0, 0), (2, "B", None, None, 0, 180)]
    )
    neighbours_df = jobs()["nearest_stations"](spark, tmp_path)
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 20_015_087),
        (2, 1, 1, 20_015_087),
    ]


@pytest.mark.parametrize("count", [3_000, 6_000])
def test_radius_search_avoids_pairwise_join_for_dense_cluster_with_distinct_values(
    spark, count
):
    stations = spark.range(count).selectExpr(
        "id", "45 + rand(1) / 4 AS latitude", "7 + rand(2) / 3 AS longitude"
    )
    part_refs, parts = collect_values_within_radius(
        to_station_points(stations), F.col("id"), 50_000
    )
    assert (
        part_refs.join(parts.groupBy("part").sum("weight"), "part")
        .agg(F.sum("sum(weight)"))
        .first()[0]
        == count**2
    )
    assert part_refs.count() + parts.count() < 30 * count


@pytest.mark.parametrize("count", [3_000, 6_000])
def test_nearest_neighbour_search_avoids_pairwise_join_at_sub_metre_distances(
    spark, monkeypatch, count
):
    get_candidates, candidates = spatial._offers, []
    monkeypatch.setattr(
        spatial,
        "_offers",
        lambda *args: candidates.append(get_candidates(*args)) or candidates[-1],
    )
    stations = spark.range(count).selectExpr(
        "id", "45 + rand(1) / 1e5 AS latitude", "7 + rand(2) / 1e5 AS longitude"
    )
    assert (
        find_nearest_neighbours(to_station_points(stations), "id", 3)
        .where("distance_m = 0")
        .count()
        == 3 * count
    )
    assert 0 < sum(df.count() for df in candidates) < 60 * count
