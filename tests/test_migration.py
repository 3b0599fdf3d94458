from datetime import date

import pytest
from pyspark.sql.functions import lit

from roadtoll.errors import SchemaError
from roadtoll.plans.migration import LOST_VALUES, alter_table, append_converted
from roadtoll.schemas import Table
from roadtoll.sources.alterations import Add, Rename, Retype
from roadtoll.sources.layer import Layer, Transaction
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df
from tests.test_plans import get_physical_plan

SEATS_TABLE = Table(
    "seats",
    "id string, seats int, code string, day string, part string",
    key=("id",),
    partition_by="part",
)
SCHEMA_CHANGES = [
    Rename("seats", "places"),
    Retype("places", "bigint"),
    Retype("code", "int"),
    Add("seats", "string"),
]


@pytest.fixture
def stored(spark, layer) -> Layer:
    rows = [
        ("a", 4, "00", "2016-02-29", "x"),
        ("b", None, "x1", "never", "y"),
        ("c", -1, None, None, "y"),
    ]
    with layer.update() as txn:
        txn.replace(SEATS_TABLE, make_df(spark, SEATS_TABLE, rows))
    return layer


def test_three_schema_versions_read_as_one_table_without_rewriting_files(spark, stored):
    original_files = set(stored.read(SEATS_TABLE).inputFiles())
    table_v2 = alter_table(stored, SEATS_TABLE, SCHEMA_CHANGES)
    with stored.update() as txn:
        txn.append(
            table_v2,
            make_df(spark, table_v2, [("d", 2**40, 7, "2020-01-01", "x", "new")]),
        )
    table_v3 = alter_table(
        stored, SEATS_TABLE, [Rename("id", "mark"), Retype("day", "date")]
    )
    append_converted(
        stored,
        {SEATS_TABLE: make_df(spark, SEATS_TABLE, [("e", 1, "", None, "z")])},
        seats=lit("late"),
    )

    assert table_v3.key == ("mark",) and original_files < set(
        stored.read(table_v3).inputFiles()
    )
    assert collect_sorted_rows(stored.read(table_v3)) == [
        ("a", 4, 0, date(2016, 2, 29), "x", None),
        ("b", None, None, None, "y", None),
        ("c", -1, None, None, "y", None),
        ("d", 2**40, 7, date(2020, 1, 1), "x", "new"),
        ("e", 1, None, None, "z", "late"),
    ]
    assert collect_sorted_rows(
        stored.read(LOST_VALUES), "row_key", "column_name", "value"
    ) == [
        ('{"id":"b"}', "code", "x1"),
        ('{"id":"e"}', "code", ""),
        ('{"mark":"b"}', "day", "never"),
    ]
    assert "EqualTo(seats,4)" in get_physical_plan(
        stored.read(table_v3).filter("places = 4")
    )
    assert collect_sorted_rows(stored.snapshot(1).read(SEATS_TABLE), "code") == [
        (None,),
        ("00",),
        ("x1",),
    ]


def test_alter_table_is_idempotent_and_stale_schemas_are_rejected(spark, stored):
    assert alter_table(stored, SEATS_TABLE, SCHEMA_CHANGES) == alter_table(
        stored, SEATS_TABLE, SCHEMA_CHANGES
    )
    assert stored.snapshot().version == 2
    with pytest.raises(SchemaError, match="mistyped columns seats, code"):
        stored.read(SEATS_TABLE)
    with pytest.raises(SchemaError, match="was altered"), stored.update() as txn:
        txn.append(SEATS_TABLE, make_df(spark, SEATS_TABLE, []))


def test_rejected_or_interrupted_migration_leaves_table_unchanged(stored, monkeypatch):
    def interrupt(_):
        raise InterruptedError

    invalid_changes = {
        "seats can't be narrowed from int to smallint": [
            Add("more", "int"),
            Retype("seats", "smallint"),
        ],
        "seats can't be narrowed from bigint to double": [
            Retype("seats", "bigint"),
            Retype("seats", "double"),
        ],
        "absent is no column": [Rename("absent", "other")],
        "CODE is a column already": [Rename("seats", "CODE")],
        "id is in the key": [Retype("id", "int")],
        "part decides where": [Rename("part", "piece")],
    }
    for message, changes in invalid_changes.items():
        with pytest.raises(SchemaError, match=message):
            alter_table(stored, SEATS_TABLE, changes)
    monkeypatch.setattr(Transaction, "publish", interrupt)
    with pytest.raises(InterruptedError):
        alter_table(stored, SEATS_TABLE, SCHEMA_CHANGES)
    assert stored.snapshot().version == 1 and stored.read(SEATS_TABLE).count() == 3
