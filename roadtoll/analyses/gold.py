"""Analyses that read only the stored Gold layer, whose accident fact holds pre-aggregated person measures.

Facts are aggregated by foreign key before the join to a dimension, to avoid skew from high-volume communes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)

from roadtoll.analyses.conditions import RANKING_COLUMNS, rank_conditions
from roadtoll.analyses.geography import classify_departments
from roadtoll.analyses.road_users import rank_by_vulnerability
from roadtoll.functions.values import rate, sum_columns, fallback_label
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.joins import join_to_parents
from roadtoll.schemas import (
    DIM_CONDITIONS,
    DIM_GEOGRAPHIE,
    DIM_ROUTE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
)
from roadtoll.sources.layer import Snapshot
from roadtoll.tables.facts import read_accidents_between
from roadtoll.tables.layout import AccidentFilter
from roadtoll.tables.marts import ACCIDENT_TOTALS
from roadtoll.tables.silver import CIRCUMSTANCE_FIELDS, PERSON_FIELDS, ROAD_FIELDS

_MEASURE_EXPRESSIONS = ACCIDENT_TOTALS | {"score_total": "sum(score_gravite_total)"}
_FIELDS = CIRCUMSTANCE_FIELDS | ROAD_FIELDS | PERSON_FIELDS


def _aggregate_fact(
    fact: DataFrame, group_columns: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    return fact.groupBy(*group_columns).agg(
        *(expr(_MEASURE_EXPRESSIONS[measure]).alias(measure) for measure in measures)
    )


def _aggregate_by_commune(gold: Snapshot, measures: list[str]) -> DataFrame:
    """Return every commune in the geography dimension with its totals, using 0 for communes without accidents."""
    totals = _aggregate_fact(gold.read(FAIT_ACCIDENTS), ["geo_id"], measures)
    return gold.read(DIM_GEOGRAPHIE).join(totals, "geo_id", "left").fillna(0, measures)


def _add_code_labels(
    df: DataFrame, codebook: Codebook, columns: Sequence[str]
) -> DataFrame:
    """Add the label of each code column as `<column>_libelle`."""
    with_codes = df.withColumns({f"{column}_code": col(column) for column in columns})
    with_labels = codebook.describe(
        with_codes, {column: _FIELDS[column] for column in columns}
    )
    label_columns = (
        coalesce(f"{column}_libelle", fallback_label(column)).alias(f"{column}_libelle")
        for column in columns
    )
    return with_labels.select(*df.columns, *label_columns)


def rank_deadliest_conditions(gold: Snapshot, codebook: Codebook) -> DataFrame:
    """Return the 20 deadliest combinations of weather, lighting, road class and surface, with their labels."""
    condition_totals = (
        _aggregate_fact(
            gold.read(FAIT_ACCIDENTS),
            ["condition_id", "route_id"],
            ["nb_accidents", "nb_tues"],
        )
        .join(gold.read(DIM_CONDITIONS), "condition_id", "left")
        .join(gold.read(DIM_ROUTE), "route_id", "left")
        .select(
            "atm_code",
            "luminosite_code",
            "categorie_route_code",
            "etat_surface_code",
            "nb_accidents",
            "nb_tues",
        )
    )
    return _add_code_labels(
        rank_conditions(
            condition_totals.toDF(*RANKING_COLUMNS, "nb_accidents", "nb_tues")
        ),
        codebook,
        RANKING_COLUMNS,
    )


def build_department_typology(gold: Snapshot) -> DataFrame:
    """Classify the departments of the accidents' communes by volume and severity, and include their names."""
    measures = ["nb_accidents", "nb_accidents_graves"]
    department_name = coalesce(
        F.min("departement_name"), fallback_label("departement_code")
    ).alias("departement_name")
    department_totals = (
        _aggregate_by_commune(gold, measures)
        .groupBy("departement_code")
        .agg(department_name, *sum_columns(*measures))
    )
    return classify_departments(department_totals.filter("nb_accidents > 0"))


def rank_vulnerable_users(gold: Snapshot, codebook: Codebook) -> DataFrame:
    """Rank road user categories by mortality rate and add their labels."""
    return _add_code_labels(
        rank_by_vulnerability(gold.read(FAIT_USAGERS)), codebook, ["categorie_usager"]
    )


def severity_in_date_range(
    gold: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate accidents, victims and severity by year and department in a date range, scanning only its years."""
    measures = [
        "nb_accidents",
        "nb_accidents_graves",
        "nb_accidents_mortels",
        "nb_tues",
        "nb_victimes",
        "score_total",
    ]
    accidents_in_range = read_accidents_between(
        gold.read(FAIT_ACCIDENTS), start_date, end_date
    )
    return (
        _aggregate_fact(
            accidents_in_range,
            [expr("int(date_id DIV 10000) AS annee"), "geo_id"],
            measures,
        )
        .join(gold.read(DIM_GEOGRAPHIE), "geo_id", "left")
        .groupBy("annee", "departement_code")
        .agg(*sum_columns(*measures))
        .withColumn("gravite_moyenne", rate("score_total", "nb_accidents"))
    )


def severity_by_epci(gold: Snapshot) -> DataFrame:
    """Aggregate accidents and severity by EPCI (group of communes).

    EPCIs without accidents are included. Communes outside any EPCI share one null-key row.
    """
    measures = ["nb_accidents", "nb_accidents_graves", "nb_tues", "score_total"]
    return (
        _aggregate_by_commune(gold, measures)
        .groupBy("epci_code")
        .agg(
            when(isnotnull("epci_code"), F.min("epci_name")).alias("epci_name"),
            count("*").alias("nb_communes"),
            count("com_arm_name").alias("nb_communes_avec_arrondissement"),
            *sum_columns("population", *measures),
        )
        .withColumn("gravite_moyenne", rate("score_total", "nb_accidents"))
        .withColumn(
            "taux_accidents_pour_10k_hab",
            rate("nb_accidents", "population", per=10_000),
        )
    )


def fetch_accidents(gold: Snapshot, accident_filter: AccidentFilter) -> DataFrame:
    """Return each matching accident with its location, vehicle identifiers, and its persons' count and total score."""
    facts = accident_filter.read(gold)
    vehicle_numbers = array_join(sort_array(collect_list("num_veh")), ",").alias(
        "vehicules"
    )
    person_totals = count("*").alias("nb_usagers_lies"), F.sum(
        "score_gravite_usager"
    ).alias("score_usagers")
    accident_id = col("accident_fk").alias("accident_id")
    return (
        join_to_parents(
            facts[FAIT_ACCIDENTS],
            gold.read(DIM_GEOGRAPHIE),
            ["geo_id"],
            "left",
            spread_by="accident_id",
        )
        .join(
            facts[FAIT_VEHICULES].groupBy(accident_id).agg(vehicle_numbers),
            "accident_id",
            "left",
        )
        .join(
            facts[FAIT_USAGERS].groupBy(accident_id).agg(*person_totals),
            "accident_id",
            "left",
        )
        .fillna({"vehicules": "", "nb_usagers_lies": 0, "score_usagers": 0})
        .select(
            *(
                "num_acc",
                "date_id",
                "score_gravite_total",
                "com_code",
                "com_arm_name",
                "epci_code",
            ),
            *("vehicules", "nb_usagers_lies", "score_usagers"),
        )
    )


def get_worst_accident_per_year(gold: Snapshot) -> list[str]:
    """Return the `num_acc` with the highest severity score in each calendar year, breaking ties by lowest `num_acc`."""
    by_year = gold.read(FAIT_ACCIDENTS).groupBy(expr("date_id DIV 10000"))
    worst_accidents = by_year.agg(
        F.min(struct(-col("score_gravite_total"), "num_acc"))["num_acc"].alias(
            "num_acc"
        )
    )
    return [row.num_acc for row in worst_accidents.collect()]
