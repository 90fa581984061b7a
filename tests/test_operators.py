"""Test the generic operators against simple sequential reference implementations."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugehouse.operators import components, succession
from gaugehouse.operators.merge import apply_updates, assign_surrogate_keys, upsert
from gaugehouse.operators.series import MAX_ROWS_SETTING, SEGMENT_COLUMN, Series
from gaugehouse.operators.succession import follow_marks, resolve_unblocked_windows
from gaugehouse.schemas import EVENT_TIME, WATERMARK
from tests.support import assert_same_rows, at, rows

SECOND = timedelta(seconds=1)
RUN_COLUMNS = (
    f"station_sk long, fetched_at timestamp, response_id long, {WATERMARK} timestamp, "
    "first_start timestamp, newest_at timestamp, blocked_at timestamp"
)


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed readings: one bursty, high-volume station with an outlier timestamp, and two low-volume ones."""
    rng = random.Random(1)
    seconds = {
        1: [-2e9, *rng.sample(range(300), 200), *rng.sample(range(90_000), 100)],
        2: range(20),
        3: [5],
    }
    records = [
        (key, at("01-30") + n * SECOND, rng.choice([None, *range(5)]))
        for key in seconds
        for n in seconds[key]
    ]
    return spark.createDataFrame(
        records, f"station_sk long, {EVENT_TIME} timestamp, value long"
    )


def test_segmented_series_matches_unsegmented_window(readings, cut_series):
    series = Series.of(readings)
    assert rows(series.long_rows().select("station_sk").distinct()) == [(1,)]
    actual = (
        series.with_neighbours({"before": "value"}, {"after": "value"})
        .with_running("sum", {"total": "value"})
        .with_running("max", {"earlier": EVENT_TIME}, inclusive=False)
        .with_running(
            "min",
            {"next_known": F.when(F.isnotnull("value"), F.col(EVENT_TIME))},
            backwards=True,
        )
    )
    station_window = Window.partitionBy("station_sk").orderBy(EVENT_TIME)
    expected = {
        "before": F.lag("value").over(station_window),
        "after": F.lead("value").over(station_window),
        "total": F.sum("value").over(station_window),
        "earlier": F.lag(EVENT_TIME).over(station_window),
        "next_known": F.min(F.when(F.isnotnull("value"), F.col(EVENT_TIME))).over(
            station_window.rowsBetween(0, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(
        actual.rows.select(*readings.columns, *expected), readings.withColumns(expected)
    )


@pytest.mark.parametrize(
    "micros",
    ["id * 1000000", "IF(id = 0, -1e15, id)", "0"],
    ids=["steady", "burst", "at_once"],
)
def test_skewed_station_is_split_into_bounded_segments(spark, setting, micros):
    setting(MAX_ROWS_SETTING, 1_000)
    readings = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS station_sk",
        f"timestamp_micros(bigint({micros})) AS {EVENT_TIME}",
        "id",
    )
    sizes_df = (
        Series.of(readings, order=(EVENT_TIME, "id"))
        .segmented.groupBy("station_sk", SEGMENT_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.sum("count"), F.max("count") <= 1_000).first() == (
        90_000,
        True,
    )


@pytest.mark.parametrize("limit", [40, 1_000])
def test_watermarks_match_sequential_replay(spark, setting, limit):
    setting(MAX_ROWS_SETTING, limit)
    rng, origin = random.Random(2), at("01-30")
    records, expected = [], []
    for station, stored_watermark in enumerate([None, origin, origin + 500 * SECOND]):
        watermark = stored_watermark
        for run_index in range(150):
            # Station 0 advances in fixed sub-second steps, so its first watermark determines all later ones.
            newest_at = (
                origin
                + (
                    run_index * 0.4
                    if station == 0
                    else run_index * 0.4 + rng.uniform(-2, 2)
                )
                * SECOND
            )
            blocked_at = (
                newest_at - rng.uniform(0, 2) * SECOND
                if station and rng.random() < 0.4
                else None
            )
            start = watermark + SECOND if watermark else origin + SECOND
            if newest_at >= start and not (blocked_at and blocked_at >= start):
                watermark = newest_at
            fetched_at = origin + run_index * SECOND
            records.append(
                (
                    station,
                    fetched_at,
                    len(records),
                    stored_watermark,
                    origin + SECOND,
                    newest_at,
                    blocked_at,
                )
            )
            expected.append((len(expected), start, watermark))
    runs_df = spark.createDataFrame(records, RUN_COLUMNS)
    assert (
        rows(follow_marks(runs_df), "response_id", "window_start", "mark_after")
        == expected
    )


@pytest.mark.parametrize("in_pairs", [False, True])
def test_watermarks_handle_empty_blocked_and_out_of_order_runs(
    spark, setting, monkeypatch, in_pairs
):
    setting(MAX_ROWS_SETTING, 10)
    setting("spark.sql.shuffle.partitions", 32)
    if in_pairs:
        resolve_pairwise = succession._entry_marks_by_pairs
        monkeypatch.setattr(succession, "MAX_SHORTCUTS_IN_SEQUENCE", 0)
        monkeypatch.setattr(
            succession,
            "_entry_marks_by_pairs",
            lambda df: setting(MAX_ROWS_SETTING, 1000) or resolve_pairwise(df),
        )
    rng, origin = random.Random(8), at("01-30")
    records, expected = [], []
    for station in range(30):
        watermark = stored_watermark = rng.choice(
            [None, origin + rng.randrange(-4, 20) * SECOND / 2]
        )
        for run_index in range(60):
            first_start, newest_at = (
                origin + (run_index + rng.randrange(-6, 6)) * SECOND / 2
                for _ in range(2)
            )
            first_start += (30 - run_index) * SECOND * (station % 2)
            blocked_at = (
                newest_at - rng.randrange(8) * SECOND / 2
                if rng.random() < station / 30
                else None
            )
            if rng.random() < 0.1:
                newest_at = blocked_at = None
            start = watermark + SECOND if watermark else first_start
            if (
                newest_at
                and newest_at >= start
                and not (blocked_at and blocked_at >= start)
            ):
                watermark = newest_at
            records.append(
                (
                    station,
                    origin,
                    len(records),
                    stored_watermark,
                    first_start,
                    newest_at,
                    blocked_at,
                )
            )
            expected.append((len(expected), start, watermark))
    runs_df = spark.createDataFrame(records, RUN_COLUMNS)
    assert (
        rows(follow_marks(runs_df), "response_id", "window_start", "mark_after")
        == expected
    )


def test_unblocked_runs_need_replay_only_for_sub_second_readings(spark, monkeypatch):
    rng, origin = random.Random(3), at("01-30")
    records, expected = [], []
    for station in range(8):
        watermark = stored_watermark = [None, origin + 9 * SECOND][station % 2]
        for run_index in range(50):
            newest_at = origin + (run_index + rng.randrange(-5, 5)) * SECOND * (
                0.7 if station < 2 else 1
            )
            start = watermark + SECOND if watermark else origin
            if newest_at >= start:
                expected.append((len(records), station, start))
                watermark = newest_at
            records.append(
                (station, origin, len(records), stored_watermark, None, newest_at, None)
            )
    replayed_dfs = []
    monkeypatch.setattr(
        succession,
        "follow_marks",
        lambda df: replayed_dfs.append(df) or follow_marks(df),
    )
    assert (
        rows(
            resolve_unblocked_windows(
                spark.createDataFrame(records, RUN_COLUMNS), origin
            )
        )
        == expected
    )
    assert set(rows(replayed_dfs[0], "station_sk")) == {(0,), (1,)}


def test_all_long_series_are_segmented_regardless_of_key_count(spark, setting):
    setting(MAX_ROWS_SETTING, 2)
    many_stations_df = spark.range(4500).selectExpr(
        "id % 1500 AS station_sk", f"timestamp_seconds(id) AS {EVENT_TIME}"
    )
    assert Series.of(many_stations_df).long_rows().count() == 4500


def test_high_frequency_backlog_replays_few_rows_sequentially(
    spark, setting, monkeypatch
):
    original_play = succession._play
    sequential_row_counts = []

    def spy_on_play(transitions_df, group, order):
        if SEGMENT_COLUMN not in group:
            sequential_row_counts.append(transitions_df.count())
        return original_play(transitions_df, group, order)

    monkeypatch.setattr(succession, "_play", spy_on_play)
    setting(MAX_ROWS_SETTING, 10_000)
    time_expr = "timestamp_millis(id * 100)"
    column_exprs = [
        "1L",
        time_expr,
        "id",
        "timestamp(NULL)",
        "timestamp_millis(0)",
        time_expr,
        "timestamp(NULL)",
    ]
    runs_df = spark.createDataFrame([], RUN_COLUMNS).union(
        spark.range(100_000).selectExpr(*column_exprs)
    )
    watermarks_df = follow_marks(runs_df)
    assert (
        watermarks_df.where(
            "mark_after = timestamp_seconds(response_id div 10)"
        ).count()
        == 100_000
    )
    assert 0 < sum(sequential_row_counts) < 1_000


versions = st.dictionaries(
    st.integers(0, 5), st.tuples(*[st.none() | st.integers(0, 1)] * 2)
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(target=versions, source=versions)
def test_upsert_overwrites_only_update_columns(spark, target, source):
    def make_df(records):
        schema = pa.schema(dict.fromkeys(["key", "name", "mark"], pa.int64()))
        row_dicts = [
            dict(zip(schema.names, (key, *values))) for key, values in records.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))

    expected = {key: (*values, "kept") for key, values in target.items()}
    for key, (name, watermark) in source.items():
        if key not in target:
            expected[key] = (name, watermark, "inserted")
        elif name != target[key][0]:
            expected[key] = (name, target[key][1], "updated")
    actual = rows(upsert(make_df(target), make_df(source), ["key"], ["name"]))
    assert actual == [(key, *expected[key]) for key in sorted(expected)]


def test_updates_match_null_keys_write_only_named_fields_and_never_insert(spark):
    target_df = spark.sql(
        "VALUES (NULL, 'a', 'x'), (NULL, 'b', 'x'), ('UTC', 'c', 'x') AS t(zone, name, note)"
    )
    updates_df = spark.sql(
        """VALUES (2, NULL, array('name'), NULL, 'unnamed'), (1, NULL, array('name', 'note'), 'old', 'new'),
                  (3, 'UTC', array('Name'), 'd', 'y'), (4, 'Mars', array('name'), 'e', 'z')
           AS t(turn, zone, set_fields, name, note)"""
    )
    actual = rows(
        apply_updates(target_df, updates_df, ["zone"], ["name", "note"], ["turn"])
    )
    assert actual == [
        ("UTC", "c", "x", 0),
        (None, None, "new", 2),
        (None, None, "new", 2),
    ]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    stations = spark.range(5_000).selectExpr(
        "string(id) AS name", "IF(id < 100, id, NULL) AS key"
    )
    keys = dict(rows(assign_surrogate_keys(stations, "key", "name", above=99)))
    assert keys == dict(
        rows(assign_surrogate_keys(stations.repartition(3), "key", "name", above=99))
    )
    assert len(set(keys.values())) == 5_000
    assert all(
        key == int(name) if int(name) < 100 else key > 99 for name, key in keys.items()
    )


def test_connected_components_resolves_long_chains_across_tasks(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    monkeypatch.setattr(components, "MAX_NODES_IN_MEMORY", 40)
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    actual = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(501, 600), 999], 500)
        | {801: 800}
    )
    assert rows(actual) == sorted(expected.items())
