"""Turn raw documents into packed training sequences: filter, deduplicate, mask secrets and pack.

Each stage takes a session, the output of the previous stage, and the directory of the input tables. All but the
last return the five columns of `documents`; any other column is dropped. Null and empty texts pass every stage but
appear in no sequence. The near-duplicate stage also drops rows with a null id and keeps at most one row per id.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, desc, length, size, when

from roadtoll.llm.bpe import Lexicon
from roadtoll.llm.near_duplicates import find_near_duplicate_groups
from roadtoll.llm.packing import measure_documents, pack_documents, pack_texts
from roadtoll.llm.queries import TOXIC_FROM, read_table, toxicity_model
from roadtoll.llm.repeated_passages import remove_repeated_passages
from roadtoll.llm.secrets import masked, with_findings
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.membership import prefilter_by_keys, split_candidates_by_keys
from roadtoll.sources.scratch import (
    materialize_and_clean_shuffle,
    settled,
    temporary_steps,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return docs.select(*COLUMNS).filter(
        toxicity_model(spark, sf_dir).score("text") < TOXIC_FROM
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Only the texts that the key prefilters cannot resolve are shuffled for the exact join.
    """
    by_id = find_near_duplicate_groups(docs).groupBy("doc_id")
    decisions = materialize_and_clean_shuffle(
        by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    )
    affected_ids = materialize_and_clean_shuffle(
        decisions.filter("NOT kept OR n_rows > 1")
    )
    retained_ids = materialize_and_clean_shuffle(
        split_candidates_by_keys(decisions.filter("kept"), affected_ids, "doc_id")[0]
    )
    candidates, unaffected_docs = split_candidates_by_keys(
        docs.select(*COLUMNS).dropna(subset="doc_id"), affected_ids, "doc_id"
    )
    retained_docs = prefilter_by_keys(candidates, retained_ids, "doc_id").join(
        retained_ids, "doc_id", "left_semi"
    )
    return unaffected_docs.union(
        deduplicate_by_key(
            retained_docs, ["doc_id"], [desc(column) for column in COLUMNS[1:]]
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in earlier documents, and drop documents that lose all their words."""
    deduplicated = remove_repeated_passages(docs, keep=COLUMNS[2:]).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask definite credentials, and other random-looking strings that are specific to an owner."""
    masked_docs = with_findings(docs.select(*COLUMNS)).withColumn(
        "text", masked(col("text"), col("findings"))
    )
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("n_chars"))
    return masked_docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(measure_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written as Parquet under `spark.checkpoint.dir`."""
    return _run_stages(STAGES, spark, sf_dir)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_path: str, **packing
) -> DataFrame:
    """Clean the documents as `run` does, then tokenize and pack them, returning the token ids of each sequence.

    Args:
        packing: options passed to `pack_texts`, such as `capacity` and `mix_sources`.
    """
    docs = _run_stages(STAGES[:-1], spark, sf_dir)
    return pack_texts(docs, Lexicon.compile(docs, tokenizer_path), **packing)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order. Once a stage's output is written, delete its temporary files and the previous output."""
    *intermediate_stages, (_, final_stage) = stages
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            with stack.pop_all(), temporary_steps():
                docs = stack.enter_context(settled(stage(spark, docs, sf_dir)))
        return materialize_and_clean_shuffle(final_stage(spark, docs, sf_dir))
