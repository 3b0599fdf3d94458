"""Queries that run each corpus operator on the full tables in a directory and return compact per-document results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from roadtoll.llm.alignment import align_tokens, with_link_support
from roadtoll.llm.bpe import Lexicon
from roadtoll.llm.jaccard_join import find_jaccard_components
from roadtoll.llm.language_model import train_language_model
from roadtoll.llm.near_duplicates import find_near_duplicate_groups
from roadtoll.llm.neighbours import find_nearest_neighbours
from roadtoll.llm.packing import measure_documents, pack_documents
from roadtoll.llm.repeated_passages import remove_repeated_passages
from roadtoll.llm.spelling import group_spelling_variants, extract_words
from roadtoll.llm.tokenizer_files import ByteLevelBpe, SentencePieceBpe

TOXIC_FROM = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(n_buckets: int) -> Column:
    """Flag a deterministic fraction of the documents as held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % n_buckets == 1


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100, with distance as `score`."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both trained on 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out(5)))
    held_out = is_held_out(5).alias("held_out")
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = Lexicon.compile(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    return lexicon.encode(docs, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document pieces to 1,024-word sequences, with no repeated source or text within a sequence."""
    return pack_documents(measure_documents(read_table(spark, sf_dir, "documents")))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each frequent word of at least five letters to the more frequent word it may be a misspelling of."""
    return group_spelling_variants(
        extract_words(read_table(spark, sf_dir, "documents"), min_length=5)
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 over three-word shingles."""
    return find_jaccard_components(read_table(spark, sf_dir, "documents"))


def token_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report the corpus-wide support for its alignment links."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_bpe = ByteLevelBpe(f"{folder}/byte_bpe_50k.json")
    piece_bpe = SentencePieceBpe(f"{folder}/piece_bpe_32k.model")
    aligned_df = align_tokens(
        read_table(spark, sf_dir, "documents"), byte_bpe, piece_bpe
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    support_df = with_link_support(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return support_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
