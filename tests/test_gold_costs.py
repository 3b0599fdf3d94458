"""Check that the gold build computes each fact table once and that its sort-merge joins sort by a hashed key."""

import pytest

from roadtoll.plans.gold import build_gold
from roadtoll.session import setting
from roadtoll.sources.layer import Layer
from tests.executions import ExecutedPlan, recorded


@pytest.fixture(scope="module")
def build(spark, odd, tmp_path_factory) -> list[ExecutedPlan]:
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), recorded(
        spark
    ) as executions:
        build_gold(odd.silver, odd, Layer(spark, str(tmp_path_factory.mktemp("gold"))))
    return executions


def test_facts_are_not_recomputed_for_range_partition_sampling(build):
    assert not any(plan.matching("Exchange rangepartitioning") for plan in build)


def test_vehicle_ids_are_assigned_once(build):
    assert (
        sum(len(plan.matching(r"^Window \[row_number.*num_veh")) for plan in build) == 1
    )


def test_joins_do_not_sort_by_unhashed_accident_number(build):
    assert any(plan.matching("SortMergeJoin.*num_acc") for plan in build)
    assert not any(plan.matching(r"^Sort \[(_parent_)?num_acc") for plan in build)
