import pytest

from roadtoll.llm import queries, queries_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpora import generate_overlapping_docs, write_docs


@pytest.mark.parametrize("name", ["passage_dedup", "near_dedup"])
def test_query_matches_sql_on_edge_cases_without_auto_broadcast(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_docs(tmp_path, generate_overlapping_docs(seed=7))
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )
