import pytest
from pyspark.sql.functions import desc, shiftright

from roadtoll.operators.codebook import INLINE_LIMIT, Codebook
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.keys import highest, with_dense_id
from roadtoll.operators.membership import split_candidates_by_keys
from roadtoll.operators.packed import explode_lists
from roadtoll.operators.ranking import top_n
from roadtoll.schemas import CODE_LABELS
from roadtoll.tables import silver
from roadtoll.tables.triage import get_accepted_rows
from tests.comparison import collect_sorted_rows
from tests.datasets import code_labels, make_df


@pytest.mark.parametrize(
    ("lead", "other", "expected"),
    [
        ("A,B", "x,y", [(0, "A", "x"), (1, "B", "y")]),
        ("A,B", "x", [(0, "A", "x"), (1, "B", None)]),
        ("A", "x,y", [(0, "A", "x")]),
        ("A,,C", "x, y ,z", [(0, "A", "x"), (1, "", " y "), (2, "C", "z")]),
        (None, "x,y", [(0, "", "x")]),
        ("A,", None, [(0, "A", None), (1, "", None)]),
    ],
)
def test_first_list_determines_exploded_row_count(spark, lead, other, expected):
    df = make_df(spark, "lead string, other string", [(lead, other)])
    assert (
        collect_sorted_rows(explode_lists(df, ["lead", "other"], keep=[])) == expected
    )


def test_long_list_is_exploded_without_truncation(spark):
    items = ",".join(map(str, range(200_000)))
    exploded_df = explode_lists(
        make_df(spark, "lead string, other string", [(items, items)]),
        ["lead", "other"],
        keep=[],
    )
    assert (
        exploded_df.filter("lead = other AND int(lead) = list_position").count()
        == 200_000
    )


def test_deduplicate_keeps_first_row_in_order_and_treats_nulls_as_one_key(spark):
    df = make_df(
        spark,
        "key string, arrival int",
        [("a", 3), ("a", 1), (None, 5), (None, 2), ("b", 9)],
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], ["arrival"])) == [
        (None, 2),
        ("a", 1),
        ("b", 9),
    ]


def test_dense_ids_are_contiguous_and_independent_of_partitioning(spark):
    keys_df = spark.range(5_000).selectExpr("IF(id = 0, NULL, string(id)) AS key")
    numbered_rows = collect_sorted_rows(with_dense_id(keys_df, "id", ["key"], after=10))
    assert [dense_id for dense_id, _ in numbered_rows] == list(range(11, 5_011))
    assert (
        collect_sorted_rows(
            with_dense_id(keys_df.repartition(13), "id", ["key"], after=10)
        )
        == numbered_rows
    )


def test_dense_ids_stay_contiguous_when_shuffle_output_is_lost_mid_read(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_dense_id(
        spark.range(5_000).toDF("key").repartition(7), "id", ["key"]
    )
    row_iterator = numbered_df.toLocalIterator()
    first_row = next(row_iterator)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row.id for row in (first_row, *row_iterator)) == list(range(1, 5_001))


def test_dense_ids_follow_key_order_when_blocks_are_ordered_by_key(spark):
    keys_df = spark.range(-300, 300, 7).toDF("key").repartition(5)
    numbered_df = with_dense_id(keys_df, "id", ["key"], block=shiftright("key", 5))
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(range(-300, 300, 7), start=1)
    )


def test_highest_returns_zero_for_empty_table(spark):
    assert highest(spark.range(0), "id") == 0


def test_top_n_per_group(spark):
    df = make_df(
        spark, "team string, points int", [("a", 1), ("a", 3), ("a", 2), ("b", 0)]
    )
    assert collect_sorted_rows(top_n(df, 2, [desc("points")], per=["team"])) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 0, 1),
    ]


@pytest.fixture(params=[INLINE_LIMIT, 0], ids=["inlined", "joined"])
def either_codebook(spark, request):
    return Codebook(
        make_df(spark, CODE_LABELS, code_labels()), inline_limit=request.param
    )


def test_decode_handles_labels_numeric_codes_and_unknown_values(spark, either_codebook):
    label_cases = {"Alpha": 1, " ALPHA\t": 1, "l’ÉTÉ\xa0–\xa0tôt": 2, "gamma ray": 7}
    tie_break_cases = {"Twin": 4, "twin": 4}
    numeric_cases = {"2": 2, "07": 7, "7.0": 7, "-1": 0}
    unknown_cases = dict.fromkeys(["L'ete - tot", "6", "-1.0", "nan", "", None])
    cases = label_cases | tie_break_cases | numeric_cases | unknown_cases
    decoded_df = either_codebook.decode(
        make_df(spark, "lum string", zip(cases)), {"light": "lum"}
    )
    assert dict(collect_sorted_rows(decoded_df, "lum", "light")) == cases


def test_field_without_codebook_entries_decodes_to_null(spark, either_codebook):
    decoded_df = either_codebook.decode(
        make_df(spark, "situ string", [("Alpha",), ("1",)]), {"spot": "situ"}
    )
    assert collect_sorted_rows(decoded_df, "spot") == [(None,), (None,)]


def test_describe_returns_first_label_for_each_code(spark, either_codebook):
    described_df = either_codebook.describe(
        make_df(spark, "light_code int", zip([None, 1, 3, 6])), {"light": "lum"}
    )
    assert collect_sorted_rows(described_df) == [
        (None, None),
        (1, "Alpha"),
        (3, "Twin"),
        (6, None),
    ]


def test_joined_codebook_matches_inlined_codebook(odd):
    joined_codebook = Codebook(odd.read(CODE_LABELS), inline_limit=10)
    accepted_df = get_accepted_rows(odd.bronze)
    assert collect_sorted_rows(
        silver.usagers(accepted_df, joined_codebook).drop("id_usager")
    ) == collect_sorted_rows(
        silver.usagers(accepted_df, odd.codebook).drop("id_usager")
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_split_by_keys_has_no_false_negatives_and_few_false_positives(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = spark.range(20_000).selectExpr("IF(id = 7, NULL, string(id)) AS key")
    keys_df = df.filter("hash(key) % 10 = 0 OR key IS NULL")
    candidates, excluded, expected = (
        set(collect_sorted_rows(subset_df))
        for subset_df in (
            *split_candidates_by_keys(df, keys_df, "key"),
            keys_df.dropna(),
        )
    )
    assert expected <= candidates and len(candidates - expected) < 200
    assert len(candidates) + len(excluded) == len(candidates | excluded) == 20_000
    assert split_candidates_by_keys(df, keys_df.limit(0), "key")[0].isEmpty()
