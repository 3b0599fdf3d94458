"""Exact spatiotemporal neighbour counts for each probe (query point), without enumerating all pairs.

Coordinates are converted to Cartesian x, y, z in metres, so the poles and the date line need no special handling.
Space is partitioned into cells twice as wide as the search radius, and each probe is joined to the cells it overlaps.

In a sparse cell, the distance to every point is computed. A dense cell is subdivided into boxes, as in an
octree, and each box stores cumulative point counts by day. A box entirely within the radius is counted from
those totals, a box outside it is pruned, and only boxes that cross the boundary or may contain the nearest
point are searched further. A probe is therefore compared with at most `leaf_size` points per cell, even if a
third of all points are at one intersection. Cells with many probes are salted across all partitions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    collect_list,
    count,
    expr,
    min_by,
    sort_array,
    struct,
)

from roadtoll.operators.joins import join_to_parents
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000
# Per probe, subdividing a cell costs about as much as computing the distance to this many points.
LEAF_SIZE = 5_000
CUTS_PER_AXIS = 4
# Boxes are micrometres wide at this depth. Cells that are still dense are searched by brute force.
MAX_DEPTH = 14

_AXES = ("x", "y", "z")
_PROBE_COLUMNS = ("probe_id", "probe_x", "probe_y", "probe_z", "first_day", "last_day")


def find_neighbours_within(
    probes: DataFrame, points: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """For each probe, count the points within great-circle distance `radius_m` and within its day range.

    Args:
        probes: `probe_id, latitude, longitude, first_day, last_day`. Read several times.
        points: `latitude, longitude, day`. Days are integers.

    Returns:
        `probe_id, nb_neighbours, latest_day, nearest_m` for probes with at least one neighbour.
    """
    diameter = 2 * EARTH_RADIUS_M
    max_chord = diameter * math.sin(radius_m / diameter)
    probe_cells = _initial_probe_cells(probes, max_chord)
    points = points.select(
        "day", *_to_cartesian(""), F.hash(*points.columns).alias("spread")
    )
    points = points.withColumn("cell", _cell_id(max_chord, depth=0))

    partial_results = []
    for depth in range(1, MAX_DEPTH + 1):
        points = points.limit(0) if probe_cells.isEmpty() else points
        dense_cells = points.groupBy("cell").count().filter(col("count") > leaf_size)
        if dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells)
        flagged = join_to_parents(
            points, dense_cells, ["cell"], "left", spread_by="spread"
        )
        partial_results.append(
            _match_points(probe_cells, flagged.filter("count IS NULL"))
        )
        points = materialize(
            flagged.filter("count IS NOT NULL")
            .drop("count")
            .withColumn("box", _cell_id(max_chord, depth))
        )
        box_matches = _match_boxes(
            probe_cells, materialize(_build_bounding_boxes(points)), max_chord
        )
        partial_results.append(
            _aggregate_matches(
                box_matches.filter("is_inside"), size="size", chord="farthest"
            )
        )
        probe_cells = _refine_probe_cells(box_matches)
        points = points.drop("cell").withColumnRenamed("box", "cell")
    partial_results.append(_match_points(probe_cells, points))

    by_probe = reduce(DataFrame.union, partial_results).groupBy("probe_id")
    return by_probe.agg(
        F.sum("size").alias("nb_neighbours"),
        F.max("day").alias("latest_day"),
        (diameter * asin(F.min("chord") / diameter)).alias("nearest_m"),
    )


def find_sites_within(
    probes: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """For each probe, count the reference sites at a great-circle distance of less than `radius_m`.

    Co-located sites are aggregated and replicated to the cells their radius overlaps, so probes are not exploded.

    Args:
        probes: `probe_id, latitude, longitude`.
        sites: `site_id, latitude, longitude`.

    Returns:
        `probe_id, nb_sites, nearest_id, nearest_m` for probes with at least one site. Ties go to the lowest id.
    """
    diameter = 2 * EARTH_RADIUS_M
    max_chord = diameter * math.sin(radius_m / diameter)
    locations = sites.groupBy(*_to_cartesian("")).agg(
        count("*").alias("size"), F.min("site_id").alias("site_id")
    )
    probe_cells = probes.select("probe_id", *_to_cartesian("probe_")).withColumn(
        "cell", _cell_id(max_chord, 0, "probe_")
    )
    pairs = _join_on_cell(
        probe_cells, _explode_to_nearby_cells(locations, "", max_chord)
    ).withColumn("chord", _chord_distance("{0} - probe_{0}"))
    # Round to a micrometre, since smaller differences are floating-point error.
    sort_key = struct(F.round("chord", 6), "site_id")
    return (
        pairs.filter(col("chord") < max_chord)
        .groupBy("probe_id")
        .agg(
            F.sum("size").alias("nb_sites"),
            min_by("site_id", sort_key).alias("nearest_id"),
            (diameter * asin(F.min("chord") / diameter)).alias("nearest_m"),
        )
    )


def _join_on_cell(probe_cells: DataFrame, targets: DataFrame) -> DataFrame:
    return join_to_parents(probe_cells, targets, ["cell"], spread_by="probe_id")


def _to_cartesian(prefix: str) -> list[Column]:
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return [
        expr(f"{xy_radius} * cos(radians(longitude)) AS {prefix}x"),
        expr(f"{xy_radius} * sin(radians(longitude)) AS {prefix}y"),
        expr(f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS {prefix}z"),
    ]


def _index(coord_sql: str, max_chord: float, depth: int) -> str:
    return f"floor(({coord_sql}) / {2 * max_chord / CUTS_PER_AXIS**depth!r}D)"


def _cell_id(max_chord: float, depth: int, prefix: str = "") -> Column:
    """Return the id of a point's cell at `depth`. Cells are nested within those of the previous depth."""
    return struct(
        *(expr(_index(prefix + axis, max_chord, depth)).alias(axis) for axis in _AXES)
    )


def _chord_distance(delta_sql: str) -> Column:
    """Compute the Euclidean distance from per-axis differences. `{0}` in `delta_sql` is replaced by the axis name."""
    squares = (f"({delta_sql}) * ({delta_sql})".format(axis) for axis in _AXES)
    return expr(f"sqrt({' + '.join(squares)})")


def _explode_to_nearby_cells(df: DataFrame, prefix: str, max_chord: float) -> DataFrame:
    """Replicate each row for every `cell` within `max_chord` of its position along each axis."""
    exploded = df
    for axis in _AXES:
        low, high = (
            _index(f"{prefix}{axis} {sign} {max_chord!r}D", max_chord, depth=0)
            for sign in "-+"
        )
        exploded = exploded.withColumn(
            f"cell_{axis}", expr(f"explode(sequence({low}, {high}))")
        )
    return exploded.select(
        *df.columns,
        struct(*(col(f"cell_{axis}").alias(axis) for axis in _AXES)).alias("cell"),
    )


def _initial_probe_cells(probes: DataFrame, max_chord: float) -> DataFrame:
    """Return one row per probe and cell. Points within distance `limit` match, and are counted unless `is_counted`."""
    cartesian_probes = probes.select(
        "probe_id", "first_day", "last_day", *_to_cartesian("probe_")
    )
    probe_cells = _explode_to_nearby_cells(cartesian_probes, "probe_", max_chord)
    return probe_cells.selectExpr(
        *_PROBE_COLUMNS, "cell", "false AS is_counted", f"{max_chord!r}D AS limit"
    )


def _refine_probe_cells(box_matches: DataFrame) -> DataFrame:
    """Select the boxes to search next: those crossing the boundary, and counted ones that may hold a nearer point."""
    nearest_upper_bound = (
        "min(IF(is_inside, farthest, NULL)) OVER (PARTITION BY probe_id)"
    )
    bounded = box_matches.withColumn(
        "limit", expr(f"IF(is_inside, least({nearest_upper_bound}, limit), limit)")
    )
    candidates = bounded.filter("NOT is_inside OR closest < limit")
    probe_cells = materialize(
        candidates.selectExpr(
            *_PROBE_COLUMNS, "box AS cell", "is_inside AS is_counted", "limit"
        )
    )
    # These rows are small but compute-heavy, so their size is a poor guide to the parallelism they need.
    return probe_cells.repartition(
        get_shuffle_partitions(box_matches.sparkSession), "probe_id"
    )


def _aggregate_matches(matches: DataFrame, size: str, chord: str) -> DataFrame:
    agg_exprs = (
        f"sum(IF(is_counted, 0, {size})) AS size",
        "max(day) AS day",
        f"min({chord}) AS chord",
    )
    return matches.groupBy("probe_id").agg(*map(expr, agg_exprs))


def _match_points(probe_cells: DataFrame, points: DataFrame) -> DataFrame:
    pairs = _join_on_cell(probe_cells, points).withColumn(
        "chord", _chord_distance("{0} - probe_{0}")
    )
    return _aggregate_matches(
        pairs.filter("day BETWEEN first_day AND last_day AND chord <= limit"),
        size="1",
        chord="chord",
    )


def _build_bounding_boxes(points: DataFrame) -> DataFrame:
    """Compute each box's bounds, its sorted distinct `days`, and the cumulative point counts by day in `totals`."""
    bounds = [(bound, axis) for axis in _AXES for bound in ("min", "max")]
    return (
        points.groupBy("cell", "box", "day")
        .agg(
            count("*").alias("size"),
            *(expr(f"{bound}({axis}) AS {bound}_{axis}") for bound, axis in bounds),
        )
        .withColumn("total", expr("sum(size) OVER (PARTITION BY box ORDER BY day)"))
        .groupBy("cell", "box")
        .agg(
            sort_array(collect_list("day")).alias("days"),
            sort_array(collect_list("total")).alias("totals"),
            *(
                expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
                for bound, axis in bounds
            ),
        )
    )


def _match_boxes(
    probe_cells: DataFrame, boxes: DataFrame, max_chord: float
) -> DataFrame:
    """Join each probe to the boxes within its `limit`, with their point count and latest day in its day range."""
    pairs = (
        _join_on_cell(probe_cells, boxes)
        .withColumn(
            "closest",
            _chord_distance("greatest(min_{0} - probe_{0}, probe_{0} - max_{0}, 0)"),
        )
        .withColumn(
            "farthest",
            _chord_distance("greatest(probe_{0} - min_{0}, max_{0} - probe_{0})"),
        )
        .filter("closest <= limit")
        .selectExpr(
            "*", f"farthest <= {max_chord!r}D AS is_inside", "0 AS start", "0 AS stop"
        )
    )
    # Binary search for both ends of the probe's day range, unrolled to avoid copying the arrays.
    max_days = boxes.agg(F.max(F.size("days"))).first()[0]
    for step in (1 << bit for bit in reversed(range(max_days.bit_length()))):
        start = expr(
            f"start | IF(get(days, start | {step - 1}) < first_day, {step}, 0)"
        )
        stop = expr(f"stop | IF(get(days, stop | {step - 1}) <= last_day, {step}, 0)")
        pairs = pairs.withColumns({"start": start, "stop": stop})
    range_exprs = (
        "get(totals, stop - 1) - coalesce(get(totals, start - 1), 0) AS size",
        "get(days, stop - 1) AS day",
    )
    output_exprs = (
        *_PROBE_COLUMNS,
        "box",
        "is_counted",
        "limit",
        "closest",
        "farthest",
        "is_inside",
        *range_exprs,
    )
    return materialize(pairs.selectExpr(*output_exprs)).filter("size > 0")
