"""Watermark propagation across a station's successive runs, each resuming from the previous run's watermark.

Whether a run advances the watermark depends on all earlier runs, so this is a fold rather than a running maximum.
Each run is modelled as a *transition*: a watermark in (`_above`, `_up_to`] becomes `_target`, as does a null
watermark if `_opens` is true. Watermarks are represented as epoch microseconds.

A high-volume station's backlog is too large for one task, so it is split into segments and processed in two passes:

1. Each segment is reduced to *composed transitions* (`shortcuts`), which map each possible starting watermark
   directly to the resulting end watermark. Applying only these gives the actual starting watermark of every segment.
2. All segments are processed in parallel from those watermarks.

Usually only a few composed transitions can apply, and one task applies them in order. If a station has too many,
a parallel prefix scan composes adjacent segments into a binary tree and propagates the watermarks back down it.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime
from operator import neg

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.clock import WATERMARK_INCREMENT, micros
from gaugehouse.operators.series import SEGMENT_COLUMN, Series
from gaugehouse.schemas import WATERMARK, RESPONSE_ORDER
from gaugehouse.session import materialize

MAX_SHORTCUTS_IN_SEQUENCE = 1_000_000

_SEGMENT_KEY = ["station_sk", SEGMENT_COLUMN]
_TRANSITION_COLUMNS = {
    "_above": "bigint",
    "_up_to": "bigint",
    "_opens": "boolean",
    "_target": "bigint",
}
_COMPOSED_TRANSITION_COLUMNS = {
    "station_sk": "bigint",
    SEGMENT_COLUMN: "int",
    "_turn": "int",
    **_TRANSITION_COLUMNS,
}
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}

_MIN_TIMESTAMP = -(2**62)
_NO_WATERMARK = _MIN_TIMESTAMP - 1


def follow_marks(runs: DataFrame) -> DataFrame:
    """Replay each station's runs in arrival order, adding `window_start` and `mark_after` to every run.

    Each run has `station_sk`, `fetched_at`, `response_id`, the stored watermark and three timestamps: the window
    start to use when the watermark is null (`first_start`), its latest reading (`newest_at`) and its latest reading
    that would be rejected (`blocked_at`). A run advances the watermark to `newest_at` if that falls within its
    window and `blocked_at` does not.
    """
    increment_micros = micros(WATERMARK_INCREMENT)
    transitions = runs.selectExpr(
        "*",
        f"unix_micros({WATERMARK}) AS _entry",
        f"coalesce(unix_micros(blocked_at) - {increment_micros}, {_MIN_TIMESTAMP}) AS _above",
        f"coalesce(unix_micros(newest_at) - {increment_micros}, {_MIN_TIMESTAMP}) AS _up_to",
        "(newest_at >= first_start) IS TRUE AND (blocked_at >= first_start) IS NOT TRUE AS _opens",
        "unix_micros(newest_at) AS _target",
    )
    series = Series.of(transitions, order=RESPONSE_ORDER)
    transitions = series.segmented
    if series.is_cut:
        start_watermarks = materialize(_segment_start_watermarks(series.long_rows()))
        transitions = transitions.join(
            start_watermarks, _SEGMENT_KEY, "left"
        ).withColumn("_entry", F.coalesce("_reached", "_entry"))
    return _play(transitions, _SEGMENT_KEY, RESPONSE_ORDER).selectExpr(
        *runs.columns,
        f"coalesce(timestamp_micros(_before + {increment_micros}), first_start) AS window_start",
        "timestamp_micros(_after) AS mark_after",
    )


def resolve_unblocked_windows(runs: DataFrame, first_start: datetime) -> DataFrame:
    """Return `response_id`, `station_sk` and `window_start` for the runs that load data.

    Assumes no run is blocked and all share the same `first_start`. The watermark then lags the latest reading so
    far by less than a second, and only a run with a newer reading can advance it. A running maximum is therefore
    sufficient, unless a station has two such runs less than a second apart, which requires the full fold.
    """
    increment_sql = f"INTERVAL {micros(WATERMARK_INCREMENT)} MICROSECONDS"
    runs = runs.withColumns(
        {"first_start": F.lit(first_start), "blocked_at": F.lit(None).cast("timestamp")}
    )
    eligible_runs = materialize(
        runs.where(f"newest_at >= coalesce({WATERMARK} + {increment_sql}, first_start)")
    )
    running_max = Series.of(eligible_runs, order=RESPONSE_ORDER).with_running(
        "max", {"_newest": "newest_at"}, inclusive=False
    )
    advancing_runs = materialize(
        running_max.rows.where("_newest IS NULL OR newest_at > _newest")
    )
    fallback_stations = advancing_runs.where(
        f"newest_at < _newest + {increment_sql}"
    ).select("station_sk")
    resolved_runs = advancing_runs.withColumn(
        "window_start",
        F.expr(
            f"coalesce(greatest({WATERMARK}, _newest) + {increment_sql}, first_start)"
        ),
    )
    if not fallback_stations.isEmpty():
        fallback_stations = materialize(fallback_stations.distinct())
        replayed_runs = follow_marks(
            advancing_runs.join(fallback_stations, "station_sk", "left_semi")
        ).drop("mark_after")
        resolved_runs = resolved_runs.join(
            fallback_stations, "station_sk", "left_anti"
        ).unionByName(replayed_runs)
    return resolved_runs.where("newest_at >= window_start").select(
        "response_id", "station_sk", "window_start"
    )


def _segment_start_watermarks(moves: DataFrame) -> DataFrame:
    """Compute the watermark at the start of each segment, as `_reached`."""
    # The starting watermark is at most the latest preceding reading, and is past the range of every preceding
    # unblocked transition. These bounds are usually a second apart, which prunes nearly all composed transitions.
    preceding_segments = (
        Window.partitionBy("station_sk")
        .orderBy(SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unblocked_range_end = F.when(
        F.col("_opens") & F.isnull("blocked_at"), F.col("_up_to")
    )
    stored_watermark = F.max("_entry")
    bounds = moves.groupBy(_SEGMENT_KEY).agg(
        stored_watermark.alias("_entry"),
        F.greatest(
            F.lit(_MIN_TIMESTAMP),
            stored_watermark - 1,
            F.max(F.max(unblocked_range_end)).over(preceding_segments),
        ).alias("floor"),
        F.greatest(
            stored_watermark, F.max(F.max("_target")).over(preceding_segments)
        ).alias("ceiling"),
    )
    shortcuts = materialize(
        moves.select(*_SEGMENT_KEY, *RESPONSE_ORDER, *_TRANSITION_COLUMNS)
        .groupBy(_SEGMENT_KEY)
        .applyInArrow(
            _compose_segment_transitions,
            ", ".join(
                f"{name} {sql_type}"
                for name, sql_type in _COMPOSED_TRANSITION_COLUMNS.items()
            ),
        )
        .join(bounds, _SEGMENT_KEY)
        .where("_above = _up_to OR (_up_to > floor AND _above < ceiling)")
    )
    if (
        not shortcuts.groupBy("station_sk")
        .count()
        .where(F.col("count") > MAX_SHORTCUTS_IN_SEQUENCE)
        .isEmpty()
    ):
        return _entry_marks_by_pairs(shortcuts)
    applied_transitions = _play(shortcuts, ["station_sk"], [SEGMENT_COLUMN, "_turn"])
    return applied_transitions.groupBy(_SEGMENT_KEY).agg(
        F.min_by("_before", "_turn").alias("_reached")
    )


def _entry_marks_by_pairs(shortcuts: DataFrame) -> DataFrame:
    """Compute `_segment_start_watermarks` with a parallel prefix scan, in O(log n) distributed steps for n segments.

    Each tree node is a step function: watermarks from one row's `_from` up to the next row's map to `_final`, or are
    unchanged if `_final` is null. A null watermark is represented by a sentinel lower than all other watermarks.
    """
    ranges = shortcuts.where("_above < _up_to OR _opens").selectExpr(
        "station_sk",
        f"{SEGMENT_COLUMN} AS _node",
        f"inline(array(struct(IF(_opens, {_NO_WATERMARK}, _above + 1) AS _from, _target AS _final),"
        f" struct(IF(_opens, {_NO_WATERMARK}, _up_to) + 1 AS _from, bigint(NULL) AS _final)))",
    )
    levels = [
        materialize(
            ranges.groupBy("station_sk", "_node", "_from").agg(
                F.max("_final").alias("_final")
            )
        )
    ]
    for _ in range(1, shortcuts.agg(F.max(SEGMENT_COLUMN)).first()[0].bit_length()):
        levels.append(materialize(_compose_adjacent_nodes(levels[-1])))

    start_watermarks = shortcuts.selectExpr(
        "station_sk", "0 AS _node", f"coalesce(_entry, {_NO_WATERMARK}) AS _mark"
    ).distinct()
    for height, steps in reversed(list(enumerate(levels))):
        left_children = start_watermarks.withColumn("_node", 2 * F.col("_node"))
        right_children = left_children.join(
            steps, ["station_sk", "_node"], "left"
        ).groupBy("station_sk", F.expr("_node + 1"))
        left_end_watermark = F.expr(
            "coalesce(max_by(_final, IF(_from <= _mark, _from, NULL)), max(_mark))"
        )
        children = left_children.union(right_children.agg(left_end_watermark))
        # Descend only into nodes that contain one of the station's segments.
        non_empty_nodes = shortcuts.selectExpr(
            "station_sk", f"shiftright({SEGMENT_COLUMN}, {height}) AS _node"
        ).distinct()
        start_watermarks = materialize(
            children.join(non_empty_nodes, ["station_sk", "_node"], "left_semi")
        )
    return start_watermarks.selectExpr(
        "station_sk",
        f"_node AS {SEGMENT_COLUMN}",
        f"nullif(_mark, {_NO_WATERMARK}) AS _reached",
    )


def _compose_adjacent_nodes(steps: DataFrame) -> DataFrame:
    """Compose the step functions of nodes 2n and 2n + 1, applied in that order, into parent node n."""
    child_steps = steps.selectExpr(
        "struct(station_sk, shiftright(_node, 1) AS _node) AS _pair",
        "_from",
        "_node % 2 = 0 AS _is_first",
        "_final",
    )
    step = F.struct("_from", "_final")
    active_steps = {
        "_first": F.when(F.col("_is_first"), step),
        "_second": F.when(~F.col("_is_first"), step),
    }

    # As-of lookup: sort the first function's outputs among the second's steps to find the step that applies to each.
    with_lookup_key = child_steps.withColumn(
        "_at", F.expr("IF(_is_first, coalesce(_final, _from), _from)")
    )
    matched_steps = (
        Series.of(with_lookup_key, "_pair", ["_at", "_is_first", "_from"])
        .with_running("max", active_steps)
        .rows
    )
    composed_target = F.expr(
        "IF(_is_first AND _final IS NOT NULL, coalesce(_second._final, _final), _final)"
    )
    composed_steps = materialize(
        matched_steps.select(
            "_pair", "_from", "_is_first", composed_target.alias("_final")
        )
    )

    # Fall back to the second function where the first leaves the watermark unchanged.
    merged_steps = (
        Series.of(composed_steps, "_pair", ["_from", "_is_first"])
        .with_running("max", active_steps)
        .rows
    )
    final_target = F.expr(
        "max_by(coalesce(_first._final, _second._final), _is_first) AS _final"
    )
    return (
        merged_steps.select("*", "_pair.*")
        .groupBy("station_sk", "_node", "_from")
        .agg(final_target)
    )


def _compose_segment_transitions(
    key: tuple[pa.Scalar, ...], segment: pa.Table
) -> pa.Table:
    """Return a segment's composed transitions, ordered so that none can apply to another's output.

    Transitions are processed in reverse. Invariant: the transitions processed so far map a watermark in
    (`boundaries[i + 1]`, `boundaries[i]`] to `targets[i]`, or leave it unchanged if that is None. The last output
    row has an empty range and defines the result for a null watermark.
    """
    boundaries = [math.inf]
    targets = [None]
    null_watermark_target = None
    reversed_segment = segment.sort_by(
        [(name, "descending") for name in RESPONSE_ORDER]
    )
    for lower, upper, applies_to_null, target in zip(
        *(reversed_segment[name].to_pylist() for name in _TRANSITION_COLUMNS)
    ):
        if lower >= upper:
            continue
        downstream_target = targets[bisect_right(boundaries, -target, key=neg) - 1]
        final_target = target if downstream_target is None else downstream_target
        start = bisect_left(boundaries, -upper, key=neg)
        end = bisect_right(boundaries, -lower, key=neg)
        boundaries[start:end], targets[start:end] = [upper, lower], [
            final_target,
            targets[end - 1],
        ]
        if applies_to_null:
            null_watermark_target = final_target

    transitions = [
        (lower, upper, False, final_target)
        for upper, lower, final_target in zip(boundaries, boundaries[1:], targets)
        if final_target is not None
    ]
    transitions.append((0, 0, null_watermark_target is not None, null_watermark_target))
    station_sk, segment_id = (value.as_py() for value in key)
    columns = zip(
        *(
            (station_sk, segment_id, index, *transition)
            for index, transition in enumerate(transitions)
        )
    )
    return pa.table(
        list(columns),
        pa.schema(
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in _COMPOSED_TRANSITION_COLUMNS.items()
        ),
    )


def _play(moves: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Apply transitions in order, adding the watermark `_before` and `_after` each one.

    Each group starts from its `_entry`, and the watermark is the only state kept for it.
    """

    def apply_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, watermark = None, None
        for batch in batches:
            before, after = [], []
            columns = (
                batch[name].to_pylist()
                for name in (*group, "_entry", *_TRANSITION_COLUMNS)
            )
            for *key, start_watermark, lower, upper, applies_to_null, target in zip(
                *columns
            ):
                if key != current_key:
                    current_key, watermark = key, start_watermark
                before.append(watermark)
                if applies_to_null if watermark is None else lower < watermark <= upper:
                    watermark = target
                after.append(watermark)
            output_batch = batch.append_column("_before", pa.array(before, pa.int64()))
            yield output_batch.append_column("_after", pa.array(after, pa.int64()))

    input_schema = ", ".join(f"{name} {sql_type}" for name, sql_type in moves.dtypes)
    sorted_transitions = moves.repartition(*group).sortWithinPartitions(*group, *order)
    return sorted_transitions.mapInArrow(
        apply_transitions, f"{input_schema}, _before bigint, _after bigint"
    )
