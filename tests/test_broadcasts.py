"""Tests for join keys whose files fit under the broadcast threshold but whose rows are too large to broadcast."""

from datetime import datetime

from roadtoll.plans import silver as jobs
from roadtoll.queries import silver_sql
from roadtoll.sources.inputs import Inputs, Silver
from tests.comparison import assert_matches_sql
from tests.executions import recorded


def test_incremental_load_does_not_broadcast_keys_of_wide_rows(
    spark, sample_dir, layer, configure
):
    inputs = Inputs(spark, sample_dir)
    jobs.import_silver(inputs.silver, datetime(2016, 1, 1), layer)
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    with recorded(spark) as executions:
        n_inserted = jobs.load_increment(inputs.bronze, inputs.codebook, layer)
    assert (
        max(n_rows for execution in executions for n_rows in execution.broadcast_rows())
        < n_inserted / 4
    )
    assert_matches_sql(
        jobs.accident_source_report(Silver(layer.read)),
        silver_sql.SILVER_INCREMENTAL_LOAD,
        sample_dir,
    )
