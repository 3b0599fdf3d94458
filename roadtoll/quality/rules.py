"""Range and not-null data quality rules. Parquet does not enforce constraints, so violations are counted instead."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, inline, when

from roadtoll import schemas
from roadtoll.functions.dates import SEASON_MONTHS
from roadtoll.schemas import Table
from roadtoll.tables.triage import FIRST_YEAR, LAST_YEAR


class Rule(NamedTuple):
    """A SQL condition on a column. As with a CHECK constraint, only false is a violation; null passes.

    `relaxed` is an optional, more permissive condition that accepts the codes used in recent deliveries.
    """

    column: str
    condition: str
    relaxed: str | None = None


def between(
    column: str, low: int, high: int, relaxed: tuple[int, int] | None = None
) -> Rule:
    template = f"{column} BETWEEN {{}} AND {{}}"
    return Rule(
        column, template.format(low, high), relaxed and template.format(*relaxed)
    )


def not_negative(*columns: str) -> list[Rule]:
    return [Rule(column, f"{column} >= 0") for column in columns]


def required(*columns: str) -> list[Rule]:
    return [Rule(column, f"{column} IS NOT NULL") for column in columns]


# Valid ranges for the coded fields in the national accident dataset.
_COLLISION_RULES = [
    between("sens_circulation", 1, 2),
    between("obstacle_fixe", 0, 16),
    between("obstacle_mobile", 0, 9),
    between("point_choc", 0, 9, relaxed=(-1, 9)),
    between("manoeuvre", 0, 24, relaxed=(1, 26)),
]
_PERSON_RULES = [
    between("categorie_usager", 1, 4),
    between("gravite", 1, 4),
    between("sexe", 1, 2),
    between("motif_deplacement", 0, 9),
    between("localisation_pieton", 0, 8),
    between("action_pieton", 0, 9),
    between("etat_pieton", 0, 3),
]
SILVER_RANGE_RULES = {
    schemas.STORED_ACCIDENTS: [
        between("heure", 0, 23),
        between("minute", 0, 59),
        between("luminosite", 1, 5),
        between("conditions_atmospheriques", 1, 9),
        between("type_intersection", 1, 9),
        between("type_collision", 1, 7),
        between("latitude", -90, 90),
        between("longitude", -180, 180),
        Rule(
            "date_accident", f"year(date_accident) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
        ),
    ],
    schemas.STORED_LIEUX: [
        between("categorie_route", 1, 9),
        between("etat_surface", 1, 9),
        between("regime_circulation", 1, 4, relaxed=(-1, 5)),
        between("nombre_voies", 1, 20),
        between("voie_reservee", 0, 3, relaxed=(-1, 3)),
        between("profil_route", 1, 4, relaxed=(-1, 4)),
        between("trace_plan", 1, 4, relaxed=(-1, 4)),
        between("infrastructure", 0, 7, relaxed=(0, 9)),
        between("situation", 0, 5, relaxed=(0, 8)),
        Rule(
            "largeur_terre_plein",
            "largeur_terre_plein >= 0 AND largeur_terre_plein < 100",
        ),
        Rule("largeur_chaussee", "largeur_chaussee >= 0 AND largeur_chaussee < 100"),
    ],
    schemas.STORED_VEHICULES: [
        *_COLLISION_RULES,
        between("categorie_vehicule", 0, 99),
        *not_negative("nb_occupants_tc"),
    ],
    schemas.STORED_USAGERS: [*_PERSON_RULES, between("annee_naissance", 1900, 2025)],
}

COORDINATE_PAIR_RULES = [
    Rule("latitude", "latitude IS NOT NULL OR longitude IS NULL"),
    Rule("longitude", "longitude IS NOT NULL OR latitude IS NULL"),
]
SILVER_NOT_NULL_RULES = {
    schemas.STORED_ACCIDENTS: [
        *required("num_acc", "date_accident"),
        *COORDINATE_PAIR_RULES,
    ],
    schemas.STORED_LIEUX: required("num_acc"),
    schemas.STORED_VEHICULES: required("num_acc", "num_veh"),
    schemas.STORED_USAGERS: required(
        "id_usager", "num_acc", "num_veh", "gravite", "categorie_usager"
    ),
}

GOLD_RULES = {
    schemas.DIM_DATE: [
        *required(
            "date_id", "date_complete", "annee", "nom_jour", "nom_mois", "est_weekend"
        ),
        between("mois", 1, 12),
        between("jour", 1, 31),
        between("trimestre", 1, 4),
        between("semestre", 1, 2),
        between("jour_semaine", 1, 7),
        between("semaine_annee", 1, 53),
        between("jour_annee", 1, 366),
        Rule("saison", f"saison IN {tuple(SEASON_MONTHS)}"),
    ],
    schemas.DIM_GEOGRAPHIE: [
        *required("geo_id", "com_code", "departement_code"),
        *not_negative("population", "superficie_km2", "densite_population"),
    ],
    schemas.DIM_CONDITIONS: [
        *required(
            "condition_id",
            "luminosite_libelle",
            "est_nuit",
            "atm_libelle",
            "est_intemperie",
        ),
        between("luminosite_code", 1, 5),
        between("atm_code", 1, 9),
        between("niveau_risque", 1, 5),
    ],
    schemas.DIM_ROUTE: [
        *required("route_id"),
        between("categorie_route_code", 1, 9),
        between("profil_route_code", 1, 4, relaxed=(-1, 4)),
        between("trace_plan_code", 1, 4, relaxed=(-1, 4)),
        between("etat_surface_code", 1, 9),
        between("niveau_risque_route", 1, 5),
    ],
    schemas.DIM_VEHICULE: [
        *required("vehicule_id", "categorie_libelle", "est_motorise"),
        between("categorie_code", 0, 99),
        between("niveau_protection", 1, 3),
    ],
    schemas.FAIT_ACCIDENTS: [
        *required(
            "accident_id",
            "num_acc",
            "date_id",
            "est_weekend",
            "est_nuit",
            "en_agglomeration",
        ),
        *required("est_intersection", "est_accident_mortel", "est_accident_grave"),
        between("heure", 0, 23),
        *not_negative(
            "nb_vehicules", "nb_usagers_total", "nb_tues_total", "nb_blesses_hosp_total"
        ),
        *not_negative(
            "nb_blesses_legers_total", "nb_indemnes_total", "nb_victimes_total"
        ),
        *not_negative("score_gravite_total"),
    ],
    schemas.FAIT_VEHICULES: [
        *required("vehicule_id", "accident_fk", "num_acc", "num_veh"),
        *_COLLISION_RULES,
        *not_negative(
            "nb_occupants",
            "nb_tues_vehicule",
            "nb_blesses_vehicule",
            "nb_indemnes_vehicule",
        ),
    ],
    schemas.FAIT_USAGERS: [
        *required("usager_id", "vehicule_fk", "accident_fk", "num_acc"),
        *_PERSON_RULES,
        between("age", 0, 120),
        *not_negative("score_gravite_usager"),
    ],
}


def count_rule_violations(
    tables: Mapping[Table, DataFrame], rules: Mapping[Table, Sequence[Rule]]
) -> DataFrame:
    """Return one row per rule with its base and relaxed violation counts. Each table is scanned once."""
    reports = []
    for table, df in tables.items():
        count_structs = ", ".join(
            f"""struct(
                '{table.name}' AS table_name,
                '{rule.column}' AS column_name,
                count(*) AS nb_rows,
                count(*) - count({rule.column}) AS nb_null,
                count_if(NOT ({rule.condition})) AS nb_violations_base,
                count_if(NOT ({rule.relaxed or rule.condition})) AS nb_violations_relaxed)"""
            for rule in rules[table]
        )
        reports.append(
            df.agg(F.expr(f"array({count_structs}) AS rules")).select(inline("rules"))
        )
    return reduce(DataFrame.union, reports)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return a comma-separated list of the columns in each row that violate their rule, even when relaxed."""
    return concat_ws(
        ",",
        *(when(~F.expr(rule.relaxed or rule.condition), rule.column) for rule in rules),
    )


def find_violating_values(
    tables: Mapping[Table, DataFrame], rules: Mapping[Table, Sequence[Rule]]
) -> DataFrame:
    """Return one row per value that violates its rule even when relaxed, with the '/'-separated row key."""
    reports = []
    for table, df in tables.items():
        violation_exprs = {
            rule.column: f"NOT ({rule.relaxed or rule.condition})"
            for rule in rules[table]
        }
        stack_args = ", ".join(
            f"'{column}', {expr}" for column, expr in violation_exprs.items()
        )
        unpivoted_df = df.filter(" OR ".join(violation_exprs.values())).selectExpr(
            f"'{table.name}' AS table_name",
            f"concat_ws('/', {', '.join(table.key)}) AS row_key",
            f"stack({len(violation_exprs)}, {stack_args}) AS (column_name, is_broken)",
        )
        reports.append(unpivoted_df.filter("is_broken").drop("is_broken"))
    return reduce(DataFrame.union, reports)
