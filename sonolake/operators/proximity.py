"""Exact spatial searches as equi-joins on cubic grid cells in Earth-centred coordinates.

A *points* DataFrame has ``lon`` and ``lat`` columns. Nearest-neighbour search and clustering scale linearly
with the number of points, even when they are heavily skewed towards a single cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import geo
from sonolake.operators.components import connected_components
from sonolake.operators.joins import join_aggregate, spread, union_all
from sonolake.scratch import ScratchDir

AXES = ("x", "y", "z")
CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]

# Added to every search distance to cover rounding errors and ties at millimetre precision.
_DISTANCE_MARGIN_M = 0.002

# Cells with more points than this are dense. Two dense cells are never compared by brute force.
_DENSE_CELL_THRESHOLD = 32

# Tolerance between chord and great-circle distance checks. Boxes this small are compared point by point.
_ROUNDING_TOLERANCE_M = 1e-6


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(geo.cartesian("lon", "lat"))


def _with_grid_cells(points: DataFrame, cell_size: Column | float) -> DataFrame:
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in AXES}
    )


def _prefix_other_columns(rows: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    return rows.toDF(
        *(name if name in exclude else f"other_{name}" for name in rows.columns)
    )


def _squared_chord() -> Column:
    return F.expr(
        " + ".join(
            f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in AXES
        )
    )


def _explode_nearby_cells(points: DataFrame, max_distance: Column | float) -> DataFrame:
    """Replicate each point to all cells within ``max_distance``. Cells are twice that wide, so at most two per axis."""
    for axis in AXES:
        min_cell, max_cell = (
            F.floor((F.col(axis) + sign * max_distance) / (max_distance * 2))
            for sign in (-1, 1)
        )
        points = points.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_cell, max_cell))
        )
    return points


def _join_within_distance(
    left: DataFrame,
    right: DataFrame,
    max_distance: Column | float,
    on: tuple[str, ...] = (),
) -> DataFrame:
    """Join points within a Euclidean distance of ``max_distance``, prefixing right-side columns with ``other_``."""
    pairs = _explode_nearby_cells(left, max_distance).join(
        _prefix_other_columns(
            _with_grid_cells(right, max_distance * 2), (*on, *CELL_COLUMNS)
        ).hint("merge"),
        [*on, *CELL_COLUMNS],
    )
    return pairs.filter(_squared_chord() <= max_distance * max_distance).drop(
        *CELL_COLUMNS
    )


def _filter_within_radius(pairs: DataFrame, radius_m: float) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance_m", geo.distance_m("lon", "lat", "other_lon", "other_lat")
    )
    return with_distance.filter(F.col("distance_m") <= radius_m)


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each left point with every right point (as ``other_*``) within ``radius_m``, and add ``distance_m``.

    Dense cells are salted to spread their pairs across tasks: right points are hashed into small buckets and
    left points are replicated to every bucket.
    """
    max_distance = radius_m + _DISTANCE_MARGIN_M
    targets = _with_grid_cells(_with_cartesian_coords(right), 2 * max_distance)
    salt_counts = targets.groupBy(*CELL_COLUMNS).agg(
        F.ceil(F.count("*") / _DENSE_CELL_THRESHOLD).alias("parts")
    )
    hashed_salt = F.pmod(F.xxhash64(*right.columns), "parts")
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    join_key = [*CELL_COLUMNS, "part"]
    queries, targets = (
        spread(
            join_aggregate(points, salt_counts, CELL_COLUMNS)
            .withColumn("part", salt)
            .drop("parts"),
            *join_key,
        )
        for points, salt in (
            (
                _explode_nearby_cells(_with_cartesian_coords(left), max_distance),
                all_salts,
            ),
            (targets, hashed_salt),
        )
    )
    pairs = queries.join(
        _prefix_other_columns(targets, tuple(join_key)).hint("merge"), join_key
    )
    return _filter_within_radius(
        pairs.filter(_squared_chord() <= max_distance * max_distance).drop(*join_key),
        radius_m,
    )


def find_nearest_candidates(
    left: DataFrame, right: DataFrame, k: int, radius_m: float, scratch: ScratchDir
) -> DataFrame:
    """Like ``find_pairs_within_radius``, but return a small superset of each left point's ``k`` nearest neighbours.

    In dense areas, right points are counted in cells of successively halved size. If a left point's cell holds
    at least ``k`` of them, its nearest neighbours lie within that cell's diagonal, so the smallest such cell
    bounds the search distance.
    """
    queries, targets = (
        _with_grid_cells(_with_cartesian_coords(points), radius_m / math.sqrt(3))
        for points in (left, right)
    )
    eligible_cells = scratch.keep(
        targets.groupBy(*CELL_COLUMNS).count().filter(F.col("count") >= k)
    )
    if eligible_cells.filter(F.col("count") > _DENSE_CELL_THRESHOLD).isEmpty():
        return _filter_within_radius(
            _join_within_distance(
                _with_cartesian_coords(left),
                _with_cartesian_coords(right),
                radius_m + _DISTANCE_MARGIN_M,
            ),
            radius_m,
        )

    def explode_depths(points: DataFrame, depths: Iterable[int]) -> DataFrame:
        return points.withColumn("depth", F.explode(F.lit(list(depths))))

    diagonal = F.lit(float(radius_m)) / F.expr("shiftleft(1L, depth)")
    all_depths = range(math.ceil(math.log2(radius_m / _DISTANCE_MARGIN_M)) + 1)
    queries_by_depth, targets_by_depth = (
        _with_grid_cells(
            explode_depths(
                spread(points.join(eligible_cells, CELL_COLUMNS, "semi"), *AXES),
                all_depths,
            ),
            diagonal / math.sqrt(3),
        )
        for points in (queries, targets)
    )
    eligible_subcells = (
        targets_by_depth.groupBy("depth", *CELL_COLUMNS)
        .count()
        .filter(F.col("count") >= k)
    )
    grouped_queries = join_aggregate(
        queries_by_depth, eligible_subcells, ["depth", *CELL_COLUMNS], "left"
    ).groupBy(*left.columns, *AXES)
    query_depths = scratch.keep(
        grouped_queries.agg(F.expr("max(if(count IS NULL, 0, depth)) AS depth"))
    )
    used_depths = {
        0,
        *(depth for (depth,) in query_depths.select("depth").distinct().collect()),
    }
    all_queries = query_depths.unionByName(
        explode_depths(
            queries.join(eligible_cells, CELL_COLUMNS, "anti").drop(*CELL_COLUMNS), [0]
        )
    )
    return _filter_within_radius(
        _join_within_distance(
            all_queries,
            explode_depths(targets, used_depths),
            diagonal + _DISTANCE_MARGIN_M,
            ("depth",),
        ),
        radius_m,
    )


def cluster_by_distance(
    points: DataFrame, radius_m: float, scratch: ScratchDir
) -> DataFrame:
    """Assign each ``point_id`` a ``group`` label by single-linkage clustering, linking points within ``radius_m``.

    The cell diagonal is shorter than the radius, so points in the same cell are linked without comparison and
    the graph needs only one node per occupied cell.
    """
    chord = geo.chord_m(radius_m)
    cell_size = (chord - _DISTANCE_MARGIN_M) / math.sqrt(3)
    gridded_points = _with_grid_cells(_with_cartesian_coords(points), cell_size)
    cells = gridded_points.groupBy(*CELL_COLUMNS).agg(
        F.min("point_id").alias("node"),
        (F.count("*") > _DENSE_CELL_THRESHOLD).alias("is_crowded"),
    )
    members = scratch.keep(
        join_aggregate(gridded_points, cells, CELL_COLUMNS).drop(*CELL_COLUMNS)
    )

    sparse_pairs = _filter_within_radius(
        _join_within_distance(
            members, members.filter("NOT is_crowded"), chord + _DISTANCE_MARGIN_M
        ),
        radius_m,
    )
    dense_points = members.filter("is_crowded")
    edge_sets = [
        sparse_pairs.select("node", "other_node"),
        *_find_dense_cell_edges(dense_points, cell_size, radius_m, scratch),
    ]
    edges = union_all(edge_sets).filter("node != other_node")
    edges = edges.selectExpr(
        "least(node, other_node) AS a", "greatest(node, other_node) AS b"
    ).distinct()
    labelled = members.join(connected_components(edges, scratch), "node", "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("group")
    )


def _cell_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the bounding box, a sample point and the parent cell (twice as wide) of each occupied cell."""
    bounds = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    sample = F.min(F.struct(*AXES, "lon", "lat")).alias("sample")
    boxes = (
        _with_grid_cells(points, cell_size)
        .groupBy("node", *CELL_COLUMNS)
        .agg(*bounds, sample)
    )
    parent = F.array(*(F.shiftright(cell, 1) for cell in CELL_COLUMNS))
    return boxes.select(
        "*", "sample.*", F.array(*CELL_COLUMNS).alias("box"), parent.alias("parent")
    ).drop(*CELL_COLUMNS, "sample")


def _find_dense_cell_edges(
    dense_points: DataFrame, cell_size: float, radius_m: float, scratch: ScratchDir
) -> list[DataFrame]:
    """Find pairs of dense cells that have points within ``radius_m`` of each other.

    A pair is linked if its sample points are within the radius, and pruned if its bounding boxes are not.
    Only unresolved pairs are subdivided and checked again. Once the cell size reaches the rounding tolerance,
    any remaining pairs are compared point by point.
    """
    if dense_points.isEmpty():
        return []
    chord = geo.chord_m(radius_m)
    gaps = (
        f"greatest(0, min_{axis} - other_max_{axis}, other_min_{axis} - max_{axis})"
        for axis in AXES
    )
    boxes_in_range = (
        F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
        <= (chord + _ROUNDING_TOLERANCE_M) ** 2
    )
    edge_columns = ["node", "other_node"]
    boxes = _cell_bounding_boxes(dense_points, cell_size)
    pairs = scratch.keep(
        _join_within_distance(boxes, boxes, 3 * chord)
        .filter("node < other_node")
        .filter(boxes_in_range)
    )
    edge_sets = []
    while not pairs.isEmpty():
        edge_sets.append(
            _filter_within_radius(pairs, radius_m).select(*edge_columns).distinct()
        )
        unresolved = join_aggregate(pairs, edge_sets[-1], edge_columns, "anti")
        parents = unresolved.selectExpr("box AS parent", "other_box AS other_parent")
        if cell_size <= _ROUNDING_TOLERANCE_M:
            points = (
                _with_grid_cells(dense_points, cell_size)
                .select("node", "lon", "lat", F.array(*CELL_COLUMNS).alias("parent"))
                .distinct()
            )
            point_pairs = parents.join(points, "parent").join(
                _prefix_other_columns(points), "other_parent"
            )
            return [
                *edge_sets,
                _filter_within_radius(point_pairs, radius_m).select(*edge_columns),
            ]
        cell_size /= 2
        child_boxes = _cell_bounding_boxes(dense_points, cell_size)
        pairs = scratch.keep(
            parents.join(child_boxes, "parent")
            .join(_prefix_other_columns(child_boxes), "other_parent")
            .filter(boxes_in_range)
        )
    return edge_sets
