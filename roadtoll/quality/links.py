"""Foreign key checks on stored Gold: a person must resolve to the same accident directly and through their vehicle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from roadtoll.functions import people
from roadtoll.operators.joins import join_to_parents
from roadtoll.schemas import (
    DIM_GEOGRAPHIE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
    Table,
)
from roadtoll.sources.layer import Snapshot
from roadtoll.sources.scratch import materialize

BROKEN_LINKS = Table(
    "broken_links",
    "link string, problem string, row_key bigint, num_acc string, foreign_key bigint, reached string",
)


class ResolvedLinks:
    """Vehicle and person facts joined to the accident that each of their foreign keys resolves to."""

    def __init__(self, gold: Snapshot):
        self._geography = gold.read(DIM_GEOGRAPHIE)
        self._accidents = accidents = gold.read(FAIT_ACCIDENTS).select(
            "accident_id", "num_acc", "geo_id"
        )
        accidents_by_id = accidents.selectExpr(
            "accident_id AS accident_fk", "struct(*) AS direct"
        )
        accidents_by_number = accidents.selectExpr("num_acc", "struct(*) AS indirect")

        fact_df = gold.read(FAIT_VEHICULES).selectExpr(
            "vehicule_id AS row_key", "accident_fk", "num_acc"
        )
        self._vehicles = _resolve_foreign_keys(
            fact_df, accident_fk=accidents_by_id, num_acc=accidents_by_number
        )
        vehicles = self._vehicles.selectExpr(
            "row_key AS vehicule_fk", "struct(num_acc) AS vehicle", "indirect"
        )
        columns = (
            "usager_id AS row_key",
            "accident_fk",
            "vehicule_fk",
            "num_acc",
            "gravite",
        )
        fact_df = gold.read(FAIT_USAGERS).selectExpr(*columns)
        self._persons = _resolve_foreign_keys(
            fact_df, accident_fk=accidents_by_id, vehicule_fk=vehicles
        )

    def broken(self) -> DataFrame:
        """Return foreign keys that are `dangling` (null or unmatched) or `disagreeing` (parent's `num_acc` differs)."""
        foreign_keys = (
            (FAIT_VEHICULES, self._vehicles, "accident_fk", "direct"),
            (FAIT_USAGERS, self._persons, "accident_fk", "direct"),
            (FAIT_USAGERS, self._persons, "vehicule_fk", "vehicle"),
        )
        violations = (
            df.filter(
                f"{parent} IS NULL OR NOT {parent}.num_acc <=> num_acc"
            ).selectExpr(
                f"'{table.name}.{fk_column}' AS link",
                f"IF({parent} IS NULL, 'dangling', 'disagreeing') AS problem",
                *(
                    "row_key",
                    "num_acc",
                    f"{fk_column} AS foreign_key",
                    f"{parent}.num_acc AS reached",
                ),
            )
            for table, df, fk_column, parent in foreign_keys
        )
        return reduce(DataFrame.union, violations)

    def agreement(self) -> DataFrame:
        """Per department, count vehicles, victims by join path, and persons whose two paths resolve differently."""
        is_victim = f"gravite > {people.UNHURT}"
        mismatch_expr = (
            "NOT direct.accident_id <=> indirect.accident_id AS nb_disagreeing"
        )
        direct, indirect = (
            self._persons.dropna(subset=join_path)
            for join_path in ("direct", "indirect")
        )
        flag_dfs = (
            self._accidents.select("geo_id"),
            self._vehicles.dropna(subset="direct").selectExpr(
                "direct.geo_id", "true AS nb_vehicules"
            ),
            direct.selectExpr(
                "direct.geo_id", f"{is_victim} AS nb_victimes_direct", mismatch_expr
            ),
            indirect.selectExpr(
                "indirect.geo_id", f"{is_victim} AS nb_victimes_via_vehicule"
            ),
        )
        count_columns = (
            "nb_vehicules",
            "nb_victimes_direct",
            "nb_victimes_via_vehicule",
            "nb_disagreeing",
        )
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs
            )
            .groupBy("geo_id")
            .agg(*(count_if(column).alias(column) for column in count_columns))
            .join(self._geography, "geo_id", "left")
            .groupBy("departement_code")
            .agg(*(F.sum(column).alias(column) for column in count_columns))
        )


def _resolve_foreign_keys(fact_df: DataFrame, **parents: DataFrame) -> DataFrame:
    joined_df = fact_df
    for join_key, parent_df in parents.items():
        joined_df = join_to_parents(
            joined_df,
            parent_df,
            [join_key],
            "left",
            spread_by="row_key",
            sample_from=fact_df,
        )
    return materialize(joined_df)
