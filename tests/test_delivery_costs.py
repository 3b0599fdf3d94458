"""Check the scan cost of ingesting a delivery."""

from roadtoll.plans.ingest import land
from roadtoll.schemas import API_PAGES
from roadtoll.sources import deliveries
from tests.datasets import make_df
from tests.executions import recorded


def test_ingestion_scans_and_parses_api_pages_once(spark, layer, tmp_path):
    # Synthetic API responses: one with a valid record and a bare number, one truncated, and one failed request.
    body = '{"records": [{"recordid": "a", "fields": {"num_acc": "1"}}, 5]}'
    make_df(
        spark, API_PAGES, [(1, 200, body), (2, 200, body[:30]), (3, 500, None)]
    ).write.parquet(f"{tmp_path}/pages")
    with recorded(spark) as executions:
        assert (
            land(
                deliveries.api_pages(spark.read.parquet(f"{tmp_path}/pages")),
                "monday",
                layer,
            )
            == 1
        )
    assert sum(sum(plan.scanned_rows("body#")) for plan in executions) == 3
    assert layer.snapshot().run_log["unreadable"]["nb_rows"] == 3
