"""Primary key uniqueness and referential integrity checks."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from roadtoll import schemas
from roadtoll.errors import IntegrityError
from roadtoll.operators.joins import join_to_parents
from roadtoll.schemas import Table
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.inputs import Silver


class ForeignKey(NamedTuple):
    """A foreign key: `columns` of `child` reference the primary key of `parent`, unless any of them is null."""

    child: Table
    columns: tuple[str, ...]
    parent: Table


SILVER_FOREIGN_KEYS = (
    ForeignKey(schemas.LIEUX, ("num_acc",), schemas.ACCIDENTS),
    ForeignKey(schemas.VEHICULES, ("num_acc",), schemas.ACCIDENTS),
    ForeignKey(schemas.USAGERS, ("num_acc",), schemas.ACCIDENTS),
    ForeignKey(schemas.USAGERS, ("num_acc", "num_veh"), schemas.VEHICULES),
)
GOLD_FOREIGN_KEYS = (
    ForeignKey(schemas.FAIT_ACCIDENTS, ("date_id",), schemas.DIM_DATE),
    ForeignKey(schemas.FAIT_ACCIDENTS, ("geo_id",), schemas.DIM_GEOGRAPHIE),
    ForeignKey(schemas.FAIT_ACCIDENTS, ("condition_id",), schemas.DIM_CONDITIONS),
    ForeignKey(schemas.FAIT_ACCIDENTS, ("route_id",), schemas.DIM_ROUTE),
    ForeignKey(schemas.FAIT_VEHICULES, ("accident_fk",), schemas.FAIT_ACCIDENTS),
    ForeignKey(schemas.FAIT_VEHICULES, ("vehicule_type_id",), schemas.DIM_VEHICULE),
    ForeignKey(schemas.FAIT_USAGERS, ("accident_fk",), schemas.FAIT_ACCIDENTS),
    ForeignKey(schemas.FAIT_USAGERS, ("vehicule_fk",), schemas.FAIT_VEHICULES),
)


def row_counts(tables: Mapping[Table, DataFrame]) -> dict[Table, int]:
    """Count the rows of each table in a single Spark job."""
    tagged_dfs = (
        df.select(lit(table.name).alias("table_name")) for table, df in tables.items()
    )
    counts = dict(
        reduce(DataFrame.union, tagged_dfs).groupBy("table_name").count().collect()
    )
    return {table: counts.get(table.name, 0) for table in tables}


def _key_counts(
    tables: Mapping[Table, DataFrame], links: Sequence[ForeignKey]
) -> DataFrame:
    """Count all primary and foreign key values in a single aggregation.

    Each table is scanned once and there is one large shuffle, regardless of the number of foreign keys. Hot keys
    are pre-aggregated before the shuffle. Encoding tables as indexes and keys as flat columns keeps rows narrow.
    """
    key_types = {table.types[column] for table in tables for column in table.key}
    key_type = "bigint" if key_types <= {"int", "bigint"} else "string"
    all_tables = [*tables, *(fk.parent for fk in links)]
    table_names = [table.name for table in all_tables]
    key_aliases = [
        f"key_{i}" for i in range(max(len(table.key) for table in all_tables))
    ]

    def build_key_struct(
        key_table: Table, columns: Sequence[str], is_primary: bool
    ) -> str:
        column_aliases = zip_longest(columns, key_aliases, fillvalue="NULL")
        key_sql = "".join(
            f"CAST({column} AS {key_type}) AS {alias}, "
            for column, alias in column_aliases
        )
        is_set = (
            "true"
            if is_primary
            else " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return f"struct({table_names.index(key_table.name)} AS table_no, {key_sql}IF({is_set}, {is_primary}, NULL) AS is_held)"

    def explode_keys(table: Table) -> DataFrame:
        fk_structs = [
            build_key_struct(fk.parent, fk.columns, False)
            for fk in links
            if fk.child == table
        ]
        return tables[table].selectExpr(
            f"inline(array({', '.join([build_key_struct(table, table.key, True), *fk_structs])}))"
        )

    return (
        reduce(DataFrame.union, map(explode_keys, tables))
        .filter("is_held IS NOT NULL")
        .groupBy("table_no", *key_aliases)
        .agg(count_if("is_held").alias("holders"), count("*").alias("mentions"))
        .groupBy("table_no")
        .agg(
            expr("sum(holders) AS nb_rows"),
            expr("count_if(holders > 0) AS nb_distinct_ids"),
            expr("sum(IF(holders = 0, mentions, 0)) AS nb_dangling"),
        )
        .select(
            lit(table_names)[col("table_no")].alias("table_name"),
            "nb_rows",
            "nb_distinct_ids",
            "nb_dangling",
        )
    )


def key_report(
    tables: Mapping[Table, DataFrame], links: Sequence[ForeignKey] = ()
) -> DataFrame:
    """Return each table's `nb_rows`, `nb_distinct_ids` and `nb_dangling` (references to it that match no row)."""
    counts = _key_counts(tables, links)
    table_names = create_literal_df(
        counts.sparkSession, ((table.name,) for table in tables), "table_name string"
    )
    return table_names.join(counts, "table_name", "left").fillna(0)


def verify_keys(
    tables: Mapping[Table, DataFrame], links: Sequence[ForeignKey] = ()
) -> None:
    """Raise IntegrityError on duplicate primary keys or dangling foreign keys."""
    violations = [
        f"{name}: {n_rows - n_distinct} repeated keys, {n_dangling} links to missing rows"
        for name, n_rows, n_distinct, n_dangling in _key_counts(tables, links).collect()
        if n_rows > n_distinct or n_dangling
    ]
    if violations:
        raise IntegrityError("; ".join(sorted(violations)))


def orphan_rows(silver: Silver) -> DataFrame:
    """Return Silver rows with a missing parent, and accidents with no road, vehicle or person."""
    accidents, lieux, vehicules, usagers = silver.by_table().values()
    anti_join = partial(join_to_parents, how="left_anti")
    violations = {
        "lieu_without_accident": lieux.join(accidents, "num_acc", "left_anti"),
        "vehicule_without_accident": anti_join(
            vehicules, accidents, ["num_acc"], spread_by="num_veh"
        ),
        "usager_without_accident": anti_join(
            usagers, accidents, ["num_acc"], spread_by="id_usager"
        ),
        "usager_without_vehicule": anti_join(
            usagers, vehicules, ["num_acc", "num_veh"], spread_by="id_usager"
        ),
        "accident_without_lieu": accidents.join(lieux, "num_acc", "left_anti"),
        "accident_without_vehicule": accidents.join(
            vehicules.select("num_acc").distinct(), "num_acc", "left_anti"
        ),
        "accident_without_usager": accidents.join(
            usagers.select("num_acc").distinct(), "num_acc", "left_anti"
        ),
    }
    reports = []
    for check_name, df in violations.items():
        id_columns = [
            column
            for column in ("num_acc", "num_veh", "id_usager")
            if column in df.columns
        ]
        reports.append(df.select(lit(check_name).alias("problem"), *id_columns))
    return reduce(
        lambda acc, report: acc.unionByName(report, allowMissingColumns=True), reports
    )
