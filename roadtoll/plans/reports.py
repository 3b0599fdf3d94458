"""Reporting jobs on the Gold layer: the headline report and the foreign key audit."""

from functools import reduce

from pyspark.sql import DataFrame

from roadtoll.analyses import gold as analyses
from roadtoll.analyses.conditions import RANKING_COLUMNS
from roadtoll.errors import IntegrityError
from roadtoll.operators.codebook import Codebook
from roadtoll.quality.links import BROKEN_LINKS, ResolvedLinks
from roadtoll.schemas import Table
from roadtoll.sources.layer import Layer, Snapshot

CONDITIONS_REPORT = Table(
    "headline_conditions",
    """rang int, conditions_atmospheriques int, conditions_atmospheriques_libelle string, luminosite int,
    luminosite_libelle string, categorie_route int, categorie_route_libelle string, etat_surface int,
    etat_surface_libelle string, nb_accidents bigint, nb_tues bigint, taux_mortalite double, taux_national double,
    ratio_surmortalite double, classement string""",
    key=("rang",),
)
ZONES_REPORT = Table(
    "headline_zones",
    """departement_code string, departement_name string, nb_accidents bigint, nb_accidents_graves bigint,
    taux_graves double, seuil_volume double, seuil_gravite double, typologie string, rang_volume int,
    rang_gravite int""",
    key=("departement_code",),
)
USERS_REPORT = Table(
    "headline_usagers",
    """categorie_usager int, categorie_usager_libelle string, nb_usagers bigint, nb_tues bigint,
    nb_blesses_hosp bigint, nb_blesses_legers bigint, nb_indemnes bigint, taux_mortalite double, taux_gravite double,
    taux_global double, ratio_vulnerabilite double, classement string, rang int""",
    key=("categorie_usager",),
)
HEADLINES = Table(
    "headlines",
    """analyse string, code string, libelle string, effectif bigint, taux double, ratio double, classement string,
    rang int""",
    key=("analyse", "code"),
)

# SQL expressions that map each report to the `HEADLINES` columns.
_HEADLINE_VALUES = {
    CONDITIONS_REPORT: (
        "'conditions'",
        f"concat_ws('/', {', '.join(RANKING_COLUMNS)})",
        f"concat_ws(' / ', {', '.join(f'{column}_libelle' for column in RANKING_COLUMNS)})",
        *("nb_accidents", "taux_mortalite", "ratio_surmortalite", "classement", "rang"),
    ),
    ZONES_REPORT: (
        *("'zones'", "departement_code", "departement_name"),
        *("nb_accidents", "taux_graves", "NULL", "typologie", "rang_gravite"),
    ),
    USERS_REPORT: (
        *("'usagers'", "categorie_usager", "categorie_usager_libelle"),
        *("nb_usagers", "taux_mortalite", "ratio_vulnerabilite", "classement", "rang"),
    ),
}


def publish_headlines(gold: Snapshot, codebook: Codebook, target: Layer) -> DataFrame:
    """Write the risk rankings for conditions, departments and road users, and return their union.

    Each analysis's row count and duration are recorded in the new version's `run_log`.
    """
    reports = {
        CONDITIONS_REPORT: analyses.rank_deadliest_conditions(gold, codebook),
        ZONES_REPORT: analyses.build_department_typology(gold),
        USERS_REPORT: analyses.rank_vulnerable_users(gold, codebook),
    }
    with target.update() as txn:
        txn.replace_all(reports)
    headline_dfs = (
        txn.read(report).selectExpr(*exprs)
        for report, exprs in _HEADLINE_VALUES.items()
    )
    return reduce(
        DataFrame.union,
        (HEADLINES.conform(df.toDF(*HEADLINES.columns)) for df in headline_dfs),
    )


def audit_foreign_keys(gold: Snapshot, target: Layer) -> DataFrame:
    """Store vehicles and persons with invalid foreign keys, and return per-department counts via both join paths.

    Raises:
        IntegrityError: if any foreign key is violated. Lists each one and is raised after the invalid rows are stored.
    """
    resolved_links = ResolvedLinks(gold)
    with target.update() as txn:
        n_violations = txn.replace(BROKEN_LINKS, resolved_links.broken())
    if n_violations:
        violations = sorted(
            txn.read(BROKEN_LINKS).groupBy("link", "problem").count().collect()
        )
        raise IntegrityError(
            "; ".join(
                f"{link}: {count} {problem}" for link, problem, count in violations
            )
        )
    return resolved_links.agreement()
