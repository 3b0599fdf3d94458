"""Compare corrections, withdrawals and deletions with a full rebuild from the remaining rows, using synthetic data."""

import pytest

from roadtoll import schemas
from roadtoll.errors import IntegrityError
from roadtoll.plans import medallion
from roadtoll.plans.corrections import redeliveries
from roadtoll.plans.gold import build_gold, extend_gold
from roadtoll.plans.medallion import run_corrections, run_medallion, run_nightly
from roadtoll.plans.silver import delete_accidents
from roadtoll.schemas import ACCIDENTS, BRONZE, CODE_LABELS, FAIT_ACCIDENTS, ZONE_MART
from roadtoll.sources.inputs import Silver
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import (
    code_labels,
    make_df,
    generate_edge_case_tables,
    write_file,
    write_inputs,
)
from tests.test_nightly import snapshot_warehouse, make_csv_delivery


def record(
    row_id: int,
    accident_number: str,
    accident_date: str,
    commune_code: str,
    severity_codes: str = "1,4",
    **overrides: str,
) -> dict:
    coded_fields = {
        **dict.fromkeys(("lum", "atm", "catr", "intsect"), "1"),
        "catu": "1,1",
        "catv": "7,7",
        "manv": "2,3",
    }
    location_fields = {
        "dep": "01",
        "dep_code": "01",
        "com": commune_code,
        "com_code": commune_code,
    }
    list_fields = {
        "num_veh": "A01,B01",
        "an_nais": "1980,1990,2000",
        "grav": severity_codes,
    }
    return {
        "row_id": row_id,
        "num_acc": accident_number,
        "date": accident_date,
        **coded_fields,
        **location_fields,
        **list_fields,
        **overrides,
    }


UNCHANGED_RECORDS = [
    record(i, f"old {i}", f"2014-05-{i:02}", "01001") for i in range(1, 8)
]
RECORDS_TO_CORRECT = [
    record(11, "worst", "2012-01-02", "01001", "2,2"),
    record(12, "moved", "2016-03-01", "01002"),
    record(13, "deleted", "2016-03-02", "01002"),
    record(14, "stays", "2016-03-03", "01002"),
]
CORRECTION_RECORDS = [
    record(21, "moved", "2017-01-01", "01003"),
    record(
        22, " moved", "2027-06-01", "01001", "3,3", catr="4", num_veh="C01", manv="3"
    ),
    record(23, "moved", "no date", "01003"),
    record(24, "worst", "2013-01-01", "01001"),
]
NIGHTLY_RECORDS = [
    record(25, "worst", "2018-01-01", "01001"),
    record(26, "new", "2018-01-01", "01004", epci_code="union"),
]


def test_corrections_propagate_to_all_layers_preserve_keys_and_persist_across_jobs(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    def apply_corrections() -> list[int]:
        withdrawn_df = make_df(
            spark, "num_acc string", [(" worst ",), ("worst",), ("new",), (None,)]
        )
        layers = run_corrections(
            redeliveries(warehouse.silver.snapshot()), withdrawn_df, base_dir, base_dir
        )
        return [layer.snapshot().version for layer in layers]

    base_dir = write_inputs(
        tmp_path / "home",
        generate_edge_case_tables()
        | {BRONZE: UNCHANGED_RECORDS + RECORDS_TO_CORRECT + CORRECTION_RECORDS},
    )
    warehouse = run_medallion(spark, base_dir, base_dir)
    gold_before = warehouse.gold.snapshot()
    marts_before = warehouse.marts.snapshot()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "extend_gold", raise_interrupted)
        apply_corrections()
    assert apply_corrections() == apply_corrections()

    original_ids = dict(
        collect_sorted_rows(gold_before.read(FAIT_ACCIDENTS), "num_acc", "accident_id")
    )
    fact_df = warehouse.gold.read(FAIT_ACCIDENTS)
    assert (
        dict(collect_sorted_rows(fact_df, "num_acc", "accident_id"))
        | {"worst": original_ids["worst"]}
        == original_ids
    )
    assert collect_sorted_rows(
        marts_before.read(ZONE_MART), "com_code", "gravite_max"
    ) == [("01001", 200), ("01002", 1)]
    assert collect_sorted_rows(
        warehouse.marts.read(ZONE_MART), "com_code", "gravite_max"
    ) == [("01001", 20)]
    assert [
        layer.read(schemas.CONDITION_MART).count()
        for layer in (marts_before, warehouse.marts)
    ] == [1, 0]

    stored_silver = Silver(warehouse.silver.snapshot().read)
    delete_accidents(
        make_df(spark, "num_acc string", [("deleted",)]),
        stored_silver,
        warehouse.silver,
    )
    run_nightly(
        make_csv_delivery(spark, NIGHTLY_RECORDS), "tonight", base_dir, base_dir
    )

    remaining_records = [
        *UNCHANGED_RECORDS,
        RECORDS_TO_CORRECT[3],
        CORRECTION_RECORDS[1],
        NIGHTLY_RECORDS[1],
    ]
    rebuild_dir = write_inputs(
        tmp_path / "standing", generate_edge_case_tables() | {BRONZE: remaining_records}
    )
    corrected = snapshot_warehouse(warehouse)
    rebuilt = snapshot_warehouse(run_medallion(spark, rebuild_dir, rebuild_dir))
    for name in rebuilt.keys() - {schemas.QUARANTINE.name}:
        assert_same_rows(corrected[name], rebuilt[name])
    for table in schemas.FACTS:
        old_df, new_df = (
            gold.read(table).filter("num_acc RLIKE 'old|stays'")
            for gold in (gold_before, warehouse.gold)
        )
        assert collect_sorted_rows(old_df) == collect_sorted_rows(new_df)
    assert warehouse.gold.read(FAIT_ACCIDENTS).filter(
        "num_acc = 'new'"
    ).first().accident_id > max(original_ids.values())

    write_file(
        tmp_path / "home" / "code_labels.parquet", CODE_LABELS, code_labels()[1:]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "build_gold", raise_interrupted)
        run_medallion(spark, base_dir, base_dir)
    source_row_ids = dict(
        collect_sorted_rows(
            warehouse.silver.read(ACCIDENTS), "num_acc", "source_row_id"
        )
    )
    assert source_row_ids["moved"] == 22 and "worst" not in source_row_ids


def test_extend_gold_rejects_duplicates_and_retraction_rewrites_only_affected_files(
    spark, odd, layer, configure
):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    build_gold(odd.silver, odd, layer)
    gold_before = layer.snapshot()
    duplicate_batch = Silver.of(
        *(df.filter("num_acc = '31'") for df in odd.silver.by_table().values())
    )
    with pytest.raises(IntegrityError, match="num_acc is stored already"):
        extend_gold(duplicate_batch, odd.codebook, layer)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        extend_gold(
            duplicate_batch,
            odd.codebook,
            layer,
            retracted=duplicate_batch.accidents.select("num_acc"),
        )
        == 1
    )
    for fact in schemas.FACTS:
        old_df, new_df = gold_before.read(fact), layer.read(fact)
        assert (
            len({*old_df.inputFiles()} - {*new_df.inputFiles()})
            <= 3
            < len(old_df.inputFiles()) / 3
        )
        assert_same_rows(
            *(
                collect_sorted_rows(df.drop("vehicule_id", "vehicule_fk"))
                for df in (old_df, new_df)
            )
        )
