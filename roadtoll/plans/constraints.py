"""Load Silver with database-style range and foreign key constraints, enforced per row.

Tables are validated from parent to child. Each row gets the first `status` that applies:

- `invalid`: it violates a range rule even when relaxed, or is an accident with only one of its two coordinates;
- `orphan`: a required parent is missing from the input;
- `parent_rejected`: a required parent is not published;
- `published`.

Every child row requires its accident, and a person who references a vehicle also requires that vehicle. A child never
affects its parent's status.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from roadtoll.errors import IntegrityError
from roadtoll.operators.joins import join_to_parents
from roadtoll.quality.integrity import SILVER_FOREIGN_KEYS, row_counts, verify_keys
from roadtoll.quality.rules import (
    COORDINATE_PAIR_RULES,
    SILVER_RANGE_RULES,
    broken_rules,
)
from roadtoll.schemas import (
    ACCIDENTS,
    LIEUX,
    SILVER_TABLES,
    SILVER_TO_STORED,
    USAGERS,
    VEHICULES,
    Table,
)
from roadtoll.session import run_concurrently
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.sources.scratch import materialize
from roadtoll.tables.facts import VEHICLE_KEY
from roadtoll.tables.silver import with_derived_columns

INVALID = "invalid"
ORPHAN = "orphan"
PARENT_REJECTED = "parent_rejected"
PUBLISHED = "published"
# `broken_rules` is a comma-separated list of the columns that failed validation.
REFUSED = {
    table: stored.extended(
        "status string, broken_rules string", name=f"refused_{table.name}"
    )
    for table, stored in SILVER_TO_STORED.items()
}


def load_with_constraints(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Overwrite the Silver tables at `target` with the valid rows from `source`, and quarantine the rest unchanged.

    Raises:
        IntegrityError: if the published and rejected row counts, read back, don't sum to the input count, or if a key
            is duplicated.
    """
    silver = Inputs(spark, source, verify=True).silver
    validated = judge(silver)
    published = Silver.of(
        *(
            SILVER_TO_STORED[table].conform(df.filter(_status_predicate(PUBLISHED)))
            for table, df in validated.items()
        )
    )
    rejected = {
        REFUSED[table]: df.filter(f"NOT {_status_predicate(PUBLISHED)}")
        for table, df in validated.items()
    }
    with Layer(spark, target).update() as txn:
        written_counts = txn.replace_all(
            with_derived_columns(published).by_table() | rejected
        )
        for table, expected in row_counts(silver.by_table()).items():
            if (
                actual := written_counts[table] + written_counts[REFUSED[table]]
            ) != expected:
                raise IntegrityError(
                    f"{table.name}: published or refused {actual} rows of {expected}"
                )
        verify_keys(txn.read_all(SILVER_TABLES), SILVER_FOREIGN_KEYS)
        txn.notes = {}
    return txn


def _status_predicate(status: str) -> str:
    return f"(status = '{status}')"


def judge(silver: Silver) -> dict[Table, DataFrame]:
    """Validate the four tables, adding `status` and `broken_rules` to every row. Each table is computed once."""

    def validate_table(table: Table, df: DataFrame) -> DataFrame:
        """Add the status columns. `_parents` is null if a parent is missing, otherwise whether all are published."""
        rules = SILVER_RANGE_RULES[SILVER_TO_STORED[table]] + (
            COORDINATE_PAIR_RULES if table == ACCIDENTS else []
        )
        status = when(col("broken_rules") != "", INVALID).when(
            isnull("_parents"), ORPHAN
        )
        status = status.when(col("_parents"), PUBLISHED).otherwise(PARENT_REJECTED)
        return materialize(
            df.withColumn("broken_rules", broken_rules(rules)).withColumn(
                "status", status
            )
        )

    def join_accident_status(table: Table, df: DataFrame) -> DataFrame:
        accident_status = accidents.selectExpr(
            "num_acc", f"{_status_predicate(PUBLISHED)} AS _parents"
        )
        return join_to_parents(
            df, accident_status, ["num_acc"], "left", spread_by=table.key[-1]
        )

    accidents = validate_table(
        ACCIDENTS, silver.accidents.withColumn("_parents", lit(True))
    )
    children = {LIEUX: silver.lieux, VEHICULES: silver.vehicules}
    tasks = (
        partial(validate_table, table, join_accident_status(table, df))
        for table, df in children.items()
    )
    lieux, vehicules = run_concurrently(accidents.sparkSession, tasks)

    # A vehicle's status already reflects its accident's, so only the few persons with no `num_veh` join to accidents.
    vehicle_status = vehicules.selectExpr(
        *VEHICLE_KEY,
        f"IF(_parents IS NULL, NULL, {_status_predicate(PUBLISHED)}) AS _parents",
    )
    with_vehicle, without_vehicle = (
        silver.usagers.filter(f"num_veh {check}")
        for check in ("IS NOT NULL", "IS NULL")
    )
    with_vehicle = join_to_parents(
        with_vehicle, vehicle_status, VEHICLE_KEY, "left", spread_by="id_usager"
    )
    usagers = validate_table(
        USAGERS,
        with_vehicle.unionByName(join_accident_status(USAGERS, without_vehicle)),
    )
    return dict(zip(SILVER_TABLES, (accidents, lieux, vehicules, usagers)))


def get_row_statuses(snapshot: Snapshot) -> DataFrame:
    """Return the source table name, key and `status` of every row written by `load_with_constraints`."""
    status_dfs = []
    for table, source in SILVER_TO_STORED.items():
        key_columns = [
            column
            for column in ("num_acc", "num_veh", "id_usager")
            if column in table.columns
        ]
        for df in (
            snapshot.read(table).withColumn("status", lit(PUBLISHED)),
            snapshot.read(REFUSED[table]),
        ):
            status_dfs.append(
                df.select(lit(source.name).alias("table_name"), *key_columns, "status")
            )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs
    )
    return combined_df.select("table_name", "num_acc", "num_veh", "id_usager", "status")
