"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé\u00a0nbsp 😀 \u2003 İ ΣΑΣ",
]
EDGE_CASE_TEXTS += ["a " * 300, "x" * 3000, "\x00 \x1c\x85"]
# Two words whose hashes collide when the hash key is 0.
HASH_COLLISION_WORDS = ["w077188", "JLQNwsby"]
# Column names that the operators also use.
CONFLICTING_COLUMNS = "shard bucket score findings kept n_tokens component_id owner group _salt a.b".split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def generate_overlapping_docs(seed: int, n_docs: int = 150) -> Docs:
    """Generate documents that mix random words, shared passages, runs and periodic spans, with random signed ids."""
    rng = random.Random(seed)
    passages = [random_text(rng, 80).split() for _ in range(6)] + [
        ["la"] * 60,
        ["tic", "tac", "tóe"] * 25,
    ]
    passages.append([rng.choice("ab") for _ in range(120)])

    def generate_fragment() -> str:
        words = rng.choice(passages)
        start = rng.randrange(len(words))
        excerpt = rng.choice([" ", " ", " ", "\n", " \t"]).join(
            words[start : start + rng.randrange(8, 70)]
        )
        return rng.choice(
            [
                excerpt,
                random_text(rng, rng.randrange(1, 30)),
                random_text(rng, 40, vocabulary=2),
            ]
        )

    texts = [
        " ".join(generate_fragment() for _ in range(rng.randrange(1, 6)))
        for _ in range(n_docs)
    ]
    texts += [*texts[:10], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)]
    return list(zip(ids, texts))


def build_documents_table(docs: Docs, n_sources: int = 7) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "lang": pa.array(
                [None if row % 5 else "en" for row in range(len(docs))], pa.string()
            ),
            "source": pa.array(
                [
                    f"s{row % n_sources}" if row % 11 else None
                    for row in range(len(docs))
                ],
                pa.string(),
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in docs], pa.int64()
            ),
        }
    )


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns whose names conflict with operator columns."""
    df = spark.createDataFrame(build_documents_table(docs)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_docs(data_dir: str) -> Docs:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_docs(data_dir: Path, docs: Docs) -> str:
    pq.write_table(build_documents_table(docs), data_dir / "documents.parquet")
    return str(data_dir)
