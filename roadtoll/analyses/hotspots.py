"""Spatial accident density and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from roadtoll.functions import people
from roadtoll.functions.geo import has_valid_location
from roadtoll.operators.grid import find_connected_components, with_neighbourhood_sum
from roadtoll.operators.proximity import find_neighbours_within
from roadtoll.sources.inputs import Silver
from roadtoll.sources.scratch import materialize
from roadtoll.tables.casualties import KILLED, SCORE, Measure, aggregate_accident_totals

CELLS_PER_DEGREE = 100
CELL_COLUMNS = ("cell_lat", "cell_lon")


def _aggregate_by_cell(silver: Silver, **measures: Measure) -> DataFrame:
    cell_indices = [
        floor(col(coordinate) * CELLS_PER_DEGREE).cast("int").alias(name)
        for coordinate, name in zip(("latitude", "longitude"), CELL_COLUMNS)
    ]
    return aggregate_accident_totals(
        silver.accidents.filter(has_valid_location()),
        silver.usagers,
        cell_indices,
        **measures,
    )


def build_density_grid(silver: Silver) -> DataFrame:
    """Aggregate accidents, deaths and severity by grid cell, and count accidents in each cell plus its neighbours."""
    cells = _aggregate_by_cell(silver, nb_tues=KILLED, score_total=SCORE)
    return with_neighbourhood_sum(
        cells, CELL_COLUMNS, "nb_accidents", "nb_accidents_around"
    )


def find_hotspot_clusters(silver: Silver, min_accidents: int = 2) -> DataFrame:
    """Find hotspots of any shape as connected components of adjacent cells with at least `min_accidents` each."""
    dense_cells = _aggregate_by_cell(silver, nb_tues=KILLED).filter(
        col("nb_accidents") >= min_accidents
    )
    clusters = find_connected_components(
        dense_cells.withColumn("nb_cells", lit(1)),
        CELL_COLUMNS,
        ["nb_cells", "nb_accidents", "nb_tues"],
    )
    return clusters.withColumnsRenamed(
        dict(zip(CELL_COLUMNS, ("anchor_lat", "anchor_lon")))
    )


def fatal_site_history(
    silver: Silver, radius_m: float = 250, lookback_days: int = 1_825
) -> DataFrame:
    """For each geolocated fatal accident, summarise accidents within `radius_m` over the preceding `lookback_days`."""
    located_accidents = silver.accidents.filter(has_valid_location()).selectExpr(
        "num_acc",
        "date_accident",
        "latitude",
        "longitude",
        "unix_date(date_accident) AS day",
    )
    fatal_ids = (
        silver.usagers.filter(col("gravite") == people.KILLED)
        .select("num_acc")
        .distinct()
    )
    fatal_accidents = materialize(located_accidents.join(fatal_ids, "num_acc"))
    probes = fatal_accidents.selectExpr(
        "*",
        "num_acc AS probe_id",
        f"day - {lookback_days} AS first_day",
        "day - 1 AS last_day",
    )
    history = find_neighbours_within(
        probes, located_accidents, radius_m
    ).withColumnRenamed("probe_id", "num_acc")
    return fatal_accidents.join(history, "num_acc", "left").selectExpr(
        "num_acc",
        "date_accident",
        "coalesce(nb_neighbours, 0) AS nb_earlier",
        "date_from_unix_date(latest_day) AS last_earlier_date",
        "nearest_m",
    )
