"""Partial aggregates of the fact tables, used to maintain the marts incrementally under inserts and deletes.

They hold only counts and sums, so they merge by summing per key, and a deleted accident counts as -1. Non-additive
measures become grouping keys instead. Accidents are counted by score to derive the exact mean, standard deviation,
min and max; vehicles by manoeuvre to derive the mode; and a commune's accidents by day to derive its first and last
dates and its years. Groups below a mart's threshold are aggregated too.

Their size is bounded by the calendar, the commune register and the code lists, regardless of fact table size.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll import schemas
from roadtoll.functions.values import sum_columns
from roadtoll.schemas import CONDITION_MART, VEHICLE_MART, WEEKLY_MART, ZONE_MART, Table
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Snapshot
from roadtoll.tables import dimensions, facts, marts

PartialAggregates = dict[Table, DataFrame]

SCORE_COLUMN = "score_gravite_total"
_ACCIDENT_COUNTS = {
    name: expression
    for name, expression in marts.ACCIDENT_TOTALS.items()
    if name.startswith("nb_")
}
_VEHICLE_COUNTS = [*marts.VEHICLE_TOTALS, "nb_accidents_impliques"]


def _define_aggregate_table(
    name: str, key: Mapping[str, str], count_columns: Iterable[str]
) -> Table:
    """Define an aggregate table's schema. The first of `count_columns` holds the row count."""
    columns = {**key, **dict.fromkeys(count_columns, "bigint")}
    return Table(name, ", ".join(map(" ".join, columns.items())), key=tuple(key))


BY_DAY = _define_aggregate_table(
    "tally_days", {"date_accident": "date", SCORE_COLUMN: "bigint"}, _ACCIDENT_COUNTS
)
BY_COMMUNE = _define_aggregate_table(
    "tally_communes", {"com_code": "string", SCORE_COLUMN: "bigint"}, _ACCIDENT_COUNTS
)
BY_CONDITIONS = _define_aggregate_table(
    "tally_conditions",
    {**dict.fromkeys(CONDITION_MART.key, "int"), SCORE_COLUMN: "bigint"},
    _ACCIDENT_COUNTS,
)
BY_CATEGORY = _define_aggregate_table(
    "tally_categories",
    {"categorie_vehicule": "int", "manoeuvre": "int"},
    _VEHICLE_COUNTS,
)
SMALL_AGGREGATE_TABLES = (BY_DAY, BY_COMMUNE, BY_CONDITIONS, BY_CATEGORY)

# By far the largest aggregate. The marts use its yearly rollup, and jobs read it only when accidents are deleted.
BY_COMMUNE_AND_DAY = _define_aggregate_table(
    "tally_commune_days",
    {"com_code": "string", "date_accident": "date"},
    ["nb_accidents"],
)
COMMUNE_YEARS = Table(
    "commune_years",
    "com_code string, annee int, premiere_date date, derniere_date date",
    key=("com_code", "annee"),
)

# Compute the moments as decimal(38, 0), so identical scores give a standard deviation of exactly 0.
_COUNT = "sum(nb_accidents)"
_SUM = f"sum(CAST({SCORE_COLUMN} AS decimal(38, 0)) * nb_accidents)"
_SUM_OF_SQUARES = (
    f"sum(CAST({SCORE_COLUMN} AS decimal(38, 0)) * {SCORE_COLUMN} * nb_accidents)"
)
_ROLLUP_EXPRESSIONS = {
    **{name: f"sum({name})" for name in _ACCIDENT_COUNTS},
    "gravite_moyenne": f"double({_SUM}) / {_COUNT}",
    "ecart_type_gravite": f"sqrt(try_divide(double({_COUNT} * {_SUM_OF_SQUARES} - {_SUM} * {_SUM}) / {_COUNT}, {_COUNT} - 1))",
    "gravite_min": f"min({SCORE_COLUMN})",
    "gravite_max": f"max({SCORE_COLUMN})",
}


def aggregate_from_measures(
    accidents_df: DataFrame, lieux_df: DataFrame, vehicles_df: DataFrame
) -> PartialAggregates:
    """Compute partial aggregates from the Silver-derived measures of a set of accidents and all their vehicles."""
    with_commune_df = accidents_df.filter("com_code IS NOT NULL")
    return {
        BY_DAY: _aggregate_accident_counts(accidents_df, *BY_DAY.key),
        BY_COMMUNE: _aggregate_accident_counts(with_commune_df, *BY_COMMUNE.key),
        BY_COMMUNE_AND_DAY: _aggregate_accident_counts(
            with_commune_df, *BY_COMMUNE_AND_DAY.key
        ),
        BY_CONDITIONS: _aggregate_accident_counts(
            facts.with_condition_and_road_codes(accidents_df, lieux_df),
            *BY_CONDITIONS.key,
        ),
        BY_CATEGORY: _aggregate_vehicle_counts(vehicles_df),
    }


def aggregate_from_facts(
    accidents_df: DataFrame, vehicles_df: DataFrame, gold: Snapshot
) -> PartialAggregates:
    """Compute partial aggregates from fact rows by surrogate key, then look up the natural keys in `gold`."""
    dates_df = gold.read(schemas.DIM_DATE).selectExpr(
        "date_id", "date_complete AS date_accident"
    )
    communes_df = gold.read(schemas.DIM_GEOGRAPHIE).select("geo_id", "com_code")
    conditions_df = gold.read(schemas.DIM_CONDITIONS)
    roads_df = gold.read(schemas.DIM_ROUTE)
    by_conditions_df = _aggregate_accident_counts(
        accidents_df, "condition_id", "route_id", SCORE_COLUMN
    )
    return {
        BY_DAY: _aggregate_accident_counts(accidents_df, "date_id", SCORE_COLUMN).join(
            dates_df, "date_id"
        ),
        BY_COMMUNE: _aggregate_accident_counts(
            accidents_df, "geo_id", SCORE_COLUMN
        ).join(communes_df, "geo_id"),
        BY_COMMUNE_AND_DAY: _aggregate_accident_counts(
            accidents_df, "geo_id", "date_id"
        )
        .join(communes_df, "geo_id")
        .join(dates_df, "date_id"),
        BY_CONDITIONS: by_conditions_df.join(conditions_df, "condition_id").join(
            roads_df, "route_id"
        ),
        BY_CATEGORY: _aggregate_vehicle_counts(
            vehicles_df.withColumnRenamed("categorie_code", "categorie_vehicule")
        ),
    }


def _aggregate_accident_counts(accidents_df: DataFrame, *key: str) -> DataFrame:
    return accidents_df.groupBy(*key).agg(*marts.build_agg_columns(_ACCIDENT_COUNTS))


def _aggregate_vehicle_counts(vehicles_df: DataFrame) -> DataFrame:
    """Aggregate vehicles by category and manoeuvre, storing distinct accident counts under a null manoeuvre.

    The distinct counts are additive because an accident is always inserted or deleted with all its vehicles.
    """
    category = "categorie_vehicule"
    grouped = vehicles_df.groupingSets(
        [[category, "num_acc"], [category, "manoeuvre"]],
        category,
        "num_acc",
        "manoeuvre",
    )
    totals = {
        name: f"sum(IF(num_acc IS NULL, {name}, 0))" for name in marts.VEHICLE_TOTALS
    }
    regrouped = grouped.agg(*marts.build_agg_columns(marts.VEHICLE_TOTALS)).groupBy(
        *BY_CATEGORY.key
    )
    return regrouped.agg(
        *marts.build_agg_columns({**totals, "nb_accidents_impliques": "count(num_acc)"})
    )


def _get_count_columns(table: Table) -> list[str]:
    return table.columns[len(table.key) :]


def total(table: Table, *partial_dfs: DataFrame) -> DataFrame:
    """Sum partial aggregates by key, dropping keys whose counts are all zero."""
    summed_df = (
        reduce(DataFrame.union, map(table.conform, partial_dfs))
        .groupBy(*table.key)
        .agg(*sum_columns(*_get_count_columns(table)))
    )
    return summed_df.filter(
        " OR ".join(f"{column} != 0" for column in _get_count_columns(table))
    )


def compute_delta(
    inserted: PartialAggregates, deleted: PartialAggregates
) -> PartialAggregates:
    """Return the net change to each aggregate. Rows that are both inserted and deleted cancel out."""
    return {
        table: total(
            table,
            inserted_df,
            deleted[table].selectExpr(
                *table.key, *(f"-{name} {name}" for name in _get_count_columns(table))
            ),
        )
        for table, inserted_df in inserted.items()
    }


def commune_years(existing_df: DataFrame, commune_days_df: DataFrame) -> DataFrame:
    """Extend the existing `COMMUNE_YEARS` date ranges to cover the days with accidents in `commune_days_df`."""
    accident_dates_df = commune_days_df.filter("nb_accidents > 0").selectExpr(
        "com_code", "year(date_accident)", *["date_accident"] * 2
    )
    grouped = (
        existing_df.select(*COMMUNE_YEARS.columns)
        .union(accident_dates_df)
        .groupBy(*COMMUNE_YEARS.key)
    )
    return grouped.agg(
        F.min("premiere_date").alias("premiere_date"),
        F.max("derniere_date").alias("derniere_date"),
    )


def build_marts_from_aggregates(
    snapshot: Snapshot, lookups: Inputs
) -> dict[Table, DataFrame]:
    """Build the four marts from a snapshot's partial aggregates, without reading the fact tables."""
    commune_years_df = snapshot.read(COMMUNE_YEARS)
    date_bounds_df = commune_years_df.selectExpr(
        "com_code", "explode(array(premiere_date, derniere_date)) AS date_accident"
    )
    zones_df = snapshot.read(BY_COMMUNE).unionByName(
        date_bounds_df, allowMissingColumns=True
    )
    by_category = snapshot.read(BY_CATEGORY).groupBy("categorie_vehicule")
    by_category = by_category.agg(
        *sum_columns(*_VEHICLE_COUNTS),
        *marts.build_agg_columns(marts.COMMONEST_MANOEUVRE),
    )
    return {
        WEEKLY_MART: marts.compute_weekly_stats(
            snapshot.read(BY_DAY), totals=_ROLLUP_EXPRESSIONS
        ),
        ZONE_MART: marts.risk_zones(
            zones_df,
            dimensions.enrich_communes(lookups.communes),
            totals=_ROLLUP_EXPRESSIONS,
        ),
        CONDITION_MART: marts.compute_condition_risk_from_codes(
            snapshot.read(BY_CONDITIONS), lookups.codebook, _ROLLUP_EXPRESSIONS
        ),
        VEHICLE_MART: marts.compute_category_risk(
            by_category, dimensions.build_category_lookup(lookups.vehicle_categories)
        ),
    }
