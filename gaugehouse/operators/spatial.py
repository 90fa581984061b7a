"""Exact neighbour searches on the globe, implemented as equi-joins on the cells of a cubic grid.

Points are rows with the x, y and z columns from `gaugehouse.functions.sphere.position`. Searches avoid all-pairs
comparisons within a cell: points at the same position are grouped, and a dense cell is tested by its bounding box
and subdivided only when that test is inconclusive.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.sphere import (
    AXES,
    chord_to_arc_metres,
    chord_distance,
    max_chord_distance,
    has_valid_coordinates,
    length,
    position,
)
from gaugehouse.session import materialize, shuffle_partitions

CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
PARENT_COLUMNS = [f"parent_{axis}" for axis in AXES]

# A cell with an edge length of 2^24 metres is large enough to contain the whole globe.
TOP_LEVEL = 24

# A point with neighbours within 2^3 metres is in a dense region, where any number of rounded distances may tie.
DENSE_CELL_LEVEL = 3

# Subdivisions per axis when a cell is refined. A power of two keeps the grids exactly nested.
GRID_REFINEMENT_FACTOR = 4

# A cell with at most this many entries is compared entry by entry instead of being subdivided.
MAX_LEAF_ENTRIES = 64

# Per-axis distances: minimum and maximum from a point to a bounding box, and the gap between two boxes.
_MIN_AXIS_DISTANCE_SQL = "greatest(low_{0} - {0}, {0} - high_{0}, 0)"
_MAX_AXIS_DISTANCE_SQL = "greatest({0} - low_{0}, high_{0} - {0})"
_BOX_AXIS_GAP_SQL = "greatest(low_{0} - other_high_{0}, other_low_{0} - high_{0}, 0)"


def to_station_points(stations: DataFrame) -> DataFrame:
    """Filter to stations with valid coordinates and add their Cartesian position."""
    return stations.where(has_valid_coordinates()).withColumns(
        position("latitude", "longitude")
    )


def find_nearest_neighbours(points: DataFrame, key: str, count: int) -> DataFrame:
    """Return each point's `count` nearest neighbours as `key`, `place` (rank), `neighbour` and `distance_m`.

    Distances are rounded to whole metres, with ties broken by the lowest key. Points are counted per cell at every
    grid level. Any cell with enough points gives an upper bound on their search radius, and each point searches the
    level that matches its tightest bound. Only points in sparse regions use a coarse grid, and only a few of those
    fit around any one cell, so the cost stays linear regardless of clustering. Dense regions, where rounding causes
    distance ties, are handled by `_dense_cell_candidates`.
    """
    # Among points at the same position, only those with the lowest keys can be nearest neighbours.
    candidates = _top_n_per_group(
        points.select(F.col(key).alias("neighbour"), *AXES),
        AXES,
        ["neighbour"],
        count + 1,
    )
    candidates, size = materialize(candidates.drop("place")), "pow(2, level)"

    def explode_grid_levels(levels: Iterable[int]) -> DataFrame:
        level_array = F.lit(list(levels)).cast("array<int>")
        return candidates.withColumn("level", F.explode(level_array)).withColumns(
            _grid_cell(size)
        )

    pyramid = explode_grid_levels(range(TOP_LEVEL + 1))
    boxes = pyramid.groupBy("level", *CELL_COLUMNS).agg(
        F.count("*").alias("entries"), *_bounding_box_aggs()
    )
    eligible_cells = materialize(
        boxes.where(f"entries > {count} OR level = {TOP_LEVEL}")
    )
    query_points = materialize(
        pyramid.join(eligible_cells, ["level", *CELL_COLUMNS])
        .groupBy(*AXES)
        # Add one metre to include points that tie after distances are rounded.
        .agg((F.min(length(_MAX_AXIS_DISTANCE_SQL)) + 1).alias("reach"))
        .withColumn("level", F.expr(f"int(least(ceil(log2(reach)), {TOP_LEVEL}))"))
    )
    levels = {row.level for row in query_points.select("level").distinct().collect()}
    sparse_levels = sorted(level for level in levels if level > DENSE_CELL_LEVEL)
    matches = (
        _explode_nearby_cells(
            _repartition_by_position(query_points.where(f"level > {DENSE_CELL_LEVEL}")),
            "reach",
            size,
            CELL_COLUMNS,
        )
        .join(
            _with_other_prefix(
                explode_grid_levels(sparse_levels),
                keep=["level", *CELL_COLUMNS, "neighbour"],
            ),
            ["level", *CELL_COLUMNS],
        )
        .where(chord_distance() <= F.col("reach"))
        .select(
            *AXES,
            "neighbour",
            chord_to_arc_metres(chord_distance()).alias("distance_m"),
        )
    )
    top_candidates = (
        _top_n_per_group(matches, AXES, ["distance_m", "neighbour"], count + 1)
        .groupBy(*AXES)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, neighbour))) AS shortlist"
            )
        )
    )
    if len(sparse_levels) < len(levels):
        dense_candidates = _dense_cell_candidates(
            query_points.where(f"level <= {DENSE_CELL_LEVEL}"), candidates, count + 1
        )
        top_candidates = reduce(DataFrame.union, dense_candidates, top_candidates)
    return (
        points.join(materialize(top_candidates), list(AXES))
        .selectExpr(
            key,
            f"posexplode(slice(filter(shortlist, entry -> entry.neighbour <> {key}), 1, {count}))",
        )
        .selectExpr(key, "pos + 1 AS place", "col.neighbour", "col.distance_m")
    )


def _dense_cell_candidates(
    query_points: DataFrame, candidates: DataFrame, wanted: int
) -> Iterator[DataFrame]:
    """Yield the top `wanted` candidates per position by distance and key, refining the grid iteratively.

    Each cell contributes only its lowest-key points. Its remaining points have higher keys and are no closer than
    its bounding box, so the cell is subdivided only if one of them could still rank in the top `wanted`.
    """
    size = 2.0**DENSE_CELL_LEVEL / GRID_REFINEMENT_FACTOR
    visits = _explode_nearby_cells(
        query_points, "reach", f"{size * GRID_REFINEMENT_FACTOR}D", PARENT_COLUMNS
    ).select(*AXES, "reach", *PARENT_COLUMNS)
    search_state = query_points.select(*AXES, F.array().alias("shortlist"))
    while True:
        gridded = _with_parent_cell(
            candidates.select("neighbour", *AXES).withColumns(_grid_cell(f"{size}D"))
        )
        candidates = materialize(
            gridded.join(
                materialize(visits.select(PARENT_COLUMNS).distinct()),
                PARENT_COLUMNS,
                "left_semi",
            )
        )
        matches = _offers(visits, candidates, wanted).groupBy(*AXES, "reach")
        matches = matches.agg(
            F.flatten(F.collect_list("offers")).alias("offers"),
            F.collect_list("rest").alias("rests"),
        )
        top_n_sql = (
            f"slice(array_distinct(sort_array(concat(shortlist, offers))), 1, {wanted})"
        )
        unresolved_cells_sql = f"filter(rests, rest -> (rest.bound >= get(shortlist, {wanted - 1})) IS NOT TRUE).cell"
        search_state = search_state.join(matches, list(AXES), "left").withColumn(
            "offers", F.expr("nvl(offers, array())")
        )
        search_state = search_state.withColumn(
            "shortlist", F.expr(top_n_sql)
        ).withColumn("open", F.expr(unresolved_cells_sql))
        search_state = materialize(
            search_state.select(*AXES, "reach", "shortlist", "open")
        )
        yield search_state.where("open IS NULL OR size(open) = 0").select(
            *AXES, "shortlist"
        )
        visits = search_state.selectExpr(
            *AXES, "reach", f"inline(open) AS ({', '.join(PARENT_COLUMNS)})"
        )
        if visits.isEmpty():
            return
        search_state = search_state.where("size(open) > 0").select(*AXES, "shortlist")
        size = size / GRID_REFINEMENT_FACTOR


def _offers(visits: DataFrame, gridded: DataFrame, wanted: int) -> DataFrame:
    """For each query point and cell in range, return candidates (`offers`) and a lower bound on any others (`rest`)."""
    representatives = _top_n_per_group(
        gridded, CELL_COLUMNS, ["neighbour"], wanted
    ).groupBy(CELL_COLUMNS)
    representatives = representatives.agg(
        F.collect_list(F.struct("neighbour", *AXES)).alias("delegates")
    )
    boxes = gridded.groupBy(*PARENT_COLUMNS, *CELL_COLUMNS).agg(
        F.count("*").alias("entries"), *_bounding_box_aggs()
    )
    boxes = materialize(boxes.join(representatives, CELL_COLUMNS))

    def build_candidate(chord_m: Column, neighbour: Column) -> Column:
        return F.struct(
            chord_to_arc_metres(chord_m).alias("distance_m"),
            neighbour.alias("neighbour"),
        )

    def point_to_candidate(point: Column) -> Column:
        return build_candidate(
            F.sqrt(sum(F.pow(F.col(axis) - point[axis], 2) for axis in AXES)),
            point["neighbour"],
        )

    lower_bound = build_candidate(
        length(_MIN_AXIS_DISTANCE_SQL), F.array_max("delegates.neighbour")
    )
    remainder = F.when(
        F.col("entries") > wanted,
        F.struct(lower_bound.alias("bound"), F.struct(*CELL_COLUMNS).alias("cell")),
    )
    cells_in_range = (
        _repartition_by_position(visits)
        .join(boxes, PARENT_COLUMNS)
        .where(length(_MIN_AXIS_DISTANCE_SQL) <= F.col("reach"))
    )
    return cells_in_range.select(
        *AXES,
        "reach",
        F.transform("delegates", point_to_candidate).alias("offers"),
        remainder.alias("rest"),
    )


def collect_values_within_radius(
    points: DataFrame, value: Column, distance_m: int
) -> tuple[DataFrame, DataFrame]:
    """Collect the values within `distance_m` of each position, including its own, as a union of parts.

    Returns the position-to-part mapping (x, y, z, `part`) and the parts (`part`, `value`, and a point count as
    `weight`). A cell fully inside the radius is a single part shared by the surrounding positions. Points in small
    boundary cells are checked individually and form a separate part for each position.
    """
    max_chord_m = max_chord_distance(distance_m)
    value_counts = points.groupBy(*AXES, value.alias("value")).agg(
        F.count("*").alias("weight")
    )
    size = max_chord_m / 2
    positions = points.select(*AXES).distinct()
    query_cells = _explode_nearby_cells(
        positions,
        f"{max_chord_m}D",
        f"{size * GRID_REFINEMENT_FACTOR}D",
        PARENT_COLUMNS,
    )
    position_part_key = F.array(*AXES).alias("part")
    memberships = [positions.select(*AXES, position_part_key)]
    parts = []
    while True:
        gridded = value_counts.withColumns(_grid_cell(f"{size}D"))
        boxes = materialize(
            _with_parent_cell(
                gridded.groupBy(CELL_COLUMNS).agg(
                    F.count("*").alias("entries"), *_bounding_box_aggs()
                )
            )
        )
        cell_action = (
            F.when(length(_MAX_AXIS_DISTANCE_SQL) < max_chord_m, "take")
            .when(F.col("entries") <= MAX_LEAF_ENTRIES, "compare")
            .otherwise("open")
        )
        cells_in_range = query_cells.join(boxes, PARENT_COLUMNS).where(
            length(_MIN_AXIS_DISTANCE_SQL) < max_chord_m
        )
        cells_in_range = materialize(
            cells_in_range.select(*AXES, *CELL_COLUMNS, cell_action.alias("treatment"))
        )
        cell_part_key = F.array(F.lit(size), *CELL_COLUMNS).alias("part")
        memberships.append(
            cells_in_range.where("treatment = 'take'").select(*AXES, cell_part_key)
        )
        parts.append(gridded.select(cell_part_key, "value", "weight"))
        leaf_entries = _with_other_prefix(
            gridded, keep=[*CELL_COLUMNS, "value", "weight"]
        )
        leaf_matches = (
            cells_in_range.where("treatment = 'compare'")
            .join(leaf_entries, CELL_COLUMNS)
            .where(chord_distance() < max_chord_m)
        )
        parts.append(leaf_matches.select(position_part_key, "value", "weight"))
        query_cells = (
            cells_in_range.where("treatment = 'open'")
            .select(*AXES, *CELL_COLUMNS)
            .toDF(*AXES, *PARENT_COLUMNS)
        )
        if query_cells.isEmpty():
            return materialize(reduce(DataFrame.union, memberships)), materialize(
                reduce(DataFrame.union, parts)
            )
        size /= GRID_REFINEMENT_FACTOR


def build_proximity_graph(
    points: DataFrame, key: str, distance_m: int
) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph with the same connected components as linking all points at most `distance_m` apart.

    Each node is a cell small enough that all its points are linked, identified by its lowest key. Returns the
    `key`-to-`node` mapping and the edges. One pair within range confirms an edge, so two cells are subdivided only
    until such a pair is found or their bounding boxes rule it out.
    """
    max_chord_m = max_chord_distance(distance_m)
    size = max_chord_m / math.sqrt(3) * (1 - 1e-9)
    gridded = points.select(key, *AXES).withColumns(_grid_cell(f"{size}D"))
    boxes = materialize(
        gridded.groupBy(CELL_COLUMNS).agg(
            F.min(key).alias("node"), *_bounding_box_aggs(), *_representative_point(key)
        )
    )
    members = gridded.join(boxes.select(*CELL_COLUMNS, "node"), CELL_COLUMNS)
    cell_pairs = (
        _explode_nearby_cells(
            boxes,
            f"{max_chord_m + size}D",
            f"{size * GRID_REFINEMENT_FACTOR}D",
            PARENT_COLUMNS,
        )
        .join(
            _with_other_prefix(_with_parent_cell(boxes), keep=PARENT_COLUMNS),
            PARENT_COLUMNS,
        )
        .where("node < other_node")
    )
    edge_columns = ["node", "other_node"]
    other_cell_columns = _other_column_names(CELL_COLUMNS)
    other_parent_columns = _other_column_names(PARENT_COLUMNS)
    edges = []
    while True:
        candidate_pairs = cell_pairs.where(length(_BOX_AXIS_GAP_SQL) < max_chord_m)
        candidate_pairs = materialize(
            candidate_pairs.select(
                *edge_columns,
                *CELL_COLUMNS,
                *other_cell_columns,
                (chord_distance() < max_chord_m).alias("proven"),
            )
        )
        edges.append(candidate_pairs.where("proven").select(edge_columns))
        unresolved_pairs = (
            candidate_pairs.join(edges[-1], edge_columns, "left_anti")
            .drop("proven")
            .toDF(*edge_columns, *PARENT_COLUMNS, *other_parent_columns)
        )
        if unresolved_pairs.isEmpty():
            return members.select(key, "node"), reduce(DataFrame.union, edges)
        size /= GRID_REFINEMENT_FACTOR
        boxes = _with_parent_cell(
            gridded.withColumns(_grid_cell(f"{size}D"))
            .groupBy(CELL_COLUMNS)
            .agg(*_bounding_box_aggs(), *_representative_point(key))
        )
        cell_pairs = unresolved_pairs.join(boxes, PARENT_COLUMNS).join(
            _with_other_prefix(boxes), other_parent_columns
        )


def _grid_cell(size: str) -> dict[str, Column]:
    """Return the cell index columns for (x, y, z). `size` is a SQL expression for the edge length in metres."""
    return {
        name: F.expr(f"floor({axis} / {size})")
        for name, axis in zip(CELL_COLUMNS, AXES)
    }


def _with_parent_cell(cells: DataFrame) -> DataFrame:
    """Add each cell's parent in the next coarser grid."""
    return cells.withColumns(
        {
            parent: F.expr(f"{cell} div {GRID_REFINEMENT_FACTOR}")
            for parent, cell in zip(PARENT_COLUMNS, CELL_COLUMNS)
        }
    )


def _explode_nearby_cells(
    points: DataFrame, radius: str, size: str, cell_columns: Sequence[str]
) -> DataFrame:
    """Explode each point into one row per cell within `radius` of it along all three axes.

    Spark cannot estimate the fan-out, so a merge hint prevents a broadcast in the subsequent join.
    """
    for name, axis in zip(cell_columns, AXES):
        first_cell = f"floor(({axis} - {radius}) / {size})"
        last_cell = f"floor(({axis} + {radius}) / {size})"
        points = points.withColumn(
            name, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    return points.hint("merge")


def _bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for a group's bounding box: `low_x`, `high_x` and so on."""
    return [
        F.expr(f"{agg_func}({axis}) AS {prefix}_{axis}")
        for axis in AXES
        for agg_func, prefix in (("min", "low"), ("max", "high"))
    ]


def _representative_point(key: str) -> list[Column]:
    """Return aggregate expressions for the position of a cell's lowest-key point."""
    return [F.expr(f"min_by({axis}, {key}) AS {axis}") for axis in AXES]


def _other_column_names(names: Sequence[str]) -> list[str]:
    return [f"other_{name}" for name in names]


def _with_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except those in `keep` with `other_`, for the right side of a self-join."""
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def _repartition_by_position(points: DataFrame) -> DataFrame:
    """Repartition by position before a join whose fan-out Spark cannot estimate from the input size."""
    return points.repartition(shuffle_partitions(points.sparkSession), *AXES)


def _top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows per group, ranked in `place`. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {count}")
