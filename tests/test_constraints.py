from datetime import date

import pytest

from roadtoll.errors import IntegrityError
from roadtoll.plans import constraints
from roadtoll.plans.constraints import REFUSED, load_with_constraints, get_row_statuses
from roadtoll.schemas import (
    ACCIDENTS,
    STORED_ACCIDENTS,
    STORED_USAGERS,
    STORED_VEHICULES,
    USAGERS,
)
from roadtoll.sources.layer import Layer
from tests.comparison import collect_sorted_rows
from tests.datasets import write_inputs

ACCIDENT_DATE_FIELD = {"date_accident": date(2016, 1, 1)}
PERSON_VEHICLE_KEYS = [
    ("ok", "A"),
    ("ok", None),
    ("ok", "bad"),
    ("ok", "absent"),
    ("bad", "A"),
    ("bad", "absent"),
    ("absent", "A"),
]
ROWS_BY_TABLE = {
    STORED_ACCIDENTS: [
        {"num_acc": "ok", **ACCIDENT_DATE_FIELD},
        {"num_acc": "bad", **ACCIDENT_DATE_FIELD, "heure": 24, "latitude": 1.0},
    ],
    STORED_VEHICULES: [
        *(
            {"num_acc": num_acc, "num_veh": "A", "manoeuvre": 26}
            for num_acc in ("ok", "bad", "absent")
        ),
        {"num_acc": "ok", "num_veh": "bad", "manoeuvre": 0},
    ],
    STORED_USAGERS: [
        {"id_usager": i, "num_acc": num_acc, "num_veh": num_veh}
        for i, (num_acc, num_veh) in enumerate(PERSON_VEHICLE_KEYS)
    ],
}


def test_rejections_record_rules_and_cascade_and_published_rows_revalidate(
    spark, tmp_path
):
    input_dir = write_inputs(tmp_path / "home", ROWS_BY_TABLE)
    first_load = load_with_constraints(spark, input_dir, f"{input_dir}/silver")
    assert collect_sorted_rows(
        first_load.read(REFUSED[ACCIDENTS]), "heure", "broken_rules"
    ) == [(24, "heure,longitude")]
    assert collect_sorted_rows(first_load.read(USAGERS), "id_usager") == [(0,), (1,)]
    statuses = [
        status
        for _, status in collect_sorted_rows(
            first_load.read(REFUSED[USAGERS]), "id_usager", "status"
        )
    ]
    assert statuses == [
        "parent_rejected",
        "orphan",
        "parent_rejected",
        "orphan",
        "orphan",
    ]
    second_load = load_with_constraints(spark, input_dir, str(tmp_path / "again"))
    assert collect_sorted_rows(get_row_statuses(second_load), "status") == 4 * [
        ("published",)
    ]


def test_load_with_row_count_mismatch_is_not_published(spark, tmp_path, monkeypatch):
    original_judge = constraints.judge
    monkeypatch.setattr(
        constraints,
        "judge",
        lambda silver: original_judge(silver.with_accidents(silver.accidents.limit(1))),
    )
    with pytest.raises(
        IntegrityError, match="accidents: published or refused 1 rows of 2"
    ):
        load_with_constraints(
            spark, write_inputs(tmp_path, ROWS_BY_TABLE), str(tmp_path / "target")
        )
    assert Layer(spark, str(tmp_path / "target")).snapshot().version == 0
