"""Group the spelling variants in a corpus under their canonical forms.

The vocabulary remains a distributed table. It is indexed in a single frequency trie that is split into equal-sized
partitions, and each word is routed to the partitions its search would probe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from roadtoll.llm.arrays import lengths_to_offsets, concat_ranges
from roadtoll.llm.frequency_trie import (
    FrequencyTrie,
    CodePointWords,
    places,
    route_to_partitions,
)
from roadtoll.llm.tasks import OutputSchema, select_id_and_text
from roadtoll.operators.joins import join_to_parents
from roadtoll.sources.scratch import (
    materialize,
    materialize_and_clean_shuffle,
    temporary_steps,
)

# ASCII letters plus the Latin-1 range that contains the accented letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
WORDS_PER_PART = 50_000
# Sampling only balances the partitions; it does not affect the result.
SAMPLE_PER_PART, MAX_SAMPLE = 100, 1_000_000
# A partition is handled by multiple tasks if it receives more than this many probes per indexed word.
PROBES_PER_WORD = 8


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts yield no words. Duplicate rows and rows with a null id are included.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return (
        select_id_and_text(docs)
        .select("doc_id", explode(matches).alias("word"))
        .withColumn("word", lowercased)
    )


def group_spelling_variants(
    words_df: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    words_per_part: int = WORDS_PER_PART,
) -> DataFrame:
    """Map each distinct `word` that meets `min_length` and `min_count` to its canonical form. Nulls are ignored.

    Returns:
        `word` and its count `n`; `n_near`, the number of words at Levenshtein distance 1, measured in code points;
        `form`, the most frequent of these (ties broken by code point order) and its count `form_n`, both null unless
        that count is at least `dominance` times `n`; and `root`, the last word in the chain of `form` links.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or forms could lead in a circle"
        )
    counts_df = (
        words_df.select("word")
        .filter(length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    with temporary_steps():
        vocab_df = materialize_and_clean_shuffle(
            counts_df.toDF("word", "n").filter(col("n") >= min_count)
        )
        candidate_form = when(
            col("other_n") >= dominance * col("n"),
            struct(-col("other_n"), "other", "other_n"),
        )
        best_match_df = (
            find_one_edit_pairs(vocab_df, words_per_part)
            .groupBy("word")
            .agg(count("*"), F.min(candidate_form))
        )
        joined_df = vocab_df.join(
            best_match_df.toDF("word", "n_near", "best"), "word", "left"
        )
        forms_df = materialize_and_clean_shuffle(
            joined_df.selectExpr(
                "word", "best.other form", "n", "n_near", "best.other_n form_n"
            )
        )
        resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
        root = coalesce("root", "word").alias("root")
        n_near = zeroifnull("n_near").alias("n_near")
        return materialize(
            resolved_df.select("word", "form", root, "n", n_near, "form_n")
        )


def find_one_edit_pairs(
    vocab_df: DataFrame, words_per_part: int = WORDS_PER_PART
) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` for every pair of words at edit distance 1, in both orders.

    Args:
        vocab_df: one row per `word`, with its count `n`. It is scanned three times.
    """
    words_df = vocab_df.select("word", "n", xxhash64("word").alias("draw"))
    partitioner_bc = words_df.sparkSession.sparkContext.broadcast(
        _Parts.balance(words_df, words_per_part)
    )
    route_output = OutputSchema(
        words_df.sparkSession, "task long, word string, n long, draw long"
    )
    pair_output = OutputSchema(
        words_df.sparkSession, "word string, n long, other string, other_n long"
    )

    def route_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, task_ids = partitioner_bc.value.tasks_for(
                CodePointWords(batch["word"]), batch["draw"].to_numpy()
            )
            yield route_output.batch([task_ids, *batch.take(row_idx).columns])

    def search_partition(rows: pa.Table) -> pa.Table:
        pairs = partitioner_bc.value.search(
            rows["task"][0].as_py(),
            CodePointWords(rows["word"]),
            rows["draw"].to_numpy(),
        )
        pair_idx = np.hstack([np.zeros((2, 0), np.int64), *pairs])
        return pair_output.table(
            [
                rows[column].take(row_idx)
                for row_idx in pair_idx
                for column in ("word", "n")
            ]
        )

    return (
        words_df.mapInArrow(route_words, route_output.schema)
        .groupBy("task")
        .applyInArrow(search_partition, pair_output.schema)
    )


@dataclass(frozen=True)
class _Parts:
    """The trie's partition boundaries and the tasks assigned to each partition.

    A partition's indexed words are replicated to all of its tasks, and its probes are salted across them.
    """

    cuts: np.ndarray
    first_tasks: np.ndarray

    @classmethod
    def balance(cls, words_df: DataFrame, words_per_part: int) -> "_Parts":
        output = OutputSchema(
            words_df.sparkSession,
            "path long, first long, last long, other_first long, other_last long",
        )

        def compute_trie_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_words in (CodePointWords(batch["word"]) for batch in batches):
                yield output.batch([batch_words.paths, *batch_words.halves.T])

        n_words = max(words_df.count(), 1)
        n_partitions = math.ceil(n_words / words_per_part)
        sample_interval = math.ceil(
            n_words / min(SAMPLE_PER_PART * n_partitions, MAX_SAMPLE)
        )
        sample = (
            words_df.filter(pmod(F.hash("word"), lit(sample_interval)) == 0)
            .mapInArrow(compute_trie_keys, output.schema)
            .toArrow()
        )
        sample_keys = np.column_stack([column.to_numpy() for column in sample.columns])
        paths = sample_keys[:, 0]
        halves = sample_keys[:, 1:]

        sorted_keys = np.sort(places(paths, halves[:, :2]), axis=None)
        step = max(math.ceil(len(sorted_keys) / n_partitions), 1)
        boundaries = np.unique(sorted_keys[step::step])
        probe_counts = sample_interval * np.bincount(
            route_to_partitions(paths, halves, boundaries)[1],
            minlength=len(boundaries) + 1,
        )
        return cls(
            boundaries,
            lengths_to_offsets(probe_counts // (PROBES_PER_WORD * words_per_part) + 1),
        )

    def _homes(self, words: CodePointWords) -> np.ndarray:
        return np.searchsorted(
            self.cuts, places(words.paths, words.halves[:, :2]), "right"
        )

    def _host(self, partitions: np.ndarray | int, salts: np.ndarray) -> np.ndarray:
        return self.first_tasks[partitions] + salts % (
            self.first_tasks[partitions + 1] - self.first_tasks[partitions]
        )

    def tasks_for(
        self, words: CodePointWords, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each word to one task per partition it probes, and to every task of the partitions that index it."""
        row_idx, partitions = route_to_partitions(words.paths, words.halves, self.cuts)
        is_indexed = (self._homes(words)[row_idx] == partitions[:, None]).any(axis=1)
        n_tasks = np.where(
            is_indexed,
            self.first_tasks[partitions + 1] - self.first_tasks[partitions],
            1,
        )
        first_tasks = np.where(
            is_indexed,
            self.first_tasks[partitions],
            self._host(partitions, salts[row_idx]),
        )
        return np.repeat(row_idx, n_tasks), concat_ranges(first_tasks, n_tasks)

    def search(
        self, task_id: int, words: CodePointWords, salts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        partition = np.searchsorted(self.first_tasks, task_id, "right") - 1
        trie = FrequencyTrie(words, self._homes(words) == partition)
        return trie.near_pairs(np.flatnonzero(self._host(partition, salts) == task_id))


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer jumping.

    Counts at least double at each link in a chain, so six jumps reach any root.
    """
    pointers_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS is_open"
    )
    while not (
        unresolved_df := pointers_df.filter("is_open").drop("is_open")
    ).isEmpty():
        parents_df = pointers_df.selectExpr(
            "word AS root", "root AS further", "is_open"
        )
        updated_df = join_to_parents(
            unresolved_df, parents_df, ["root"], "left", spread_by="word"
        )
        updated_df = updated_df.selectExpr(
            "word", "coalesce(further, root)", "coalesce(is_open, false)"
        )
        pointers_df = materialize_and_clean_shuffle(
            pointers_df.filter("NOT is_open").union(updated_df)
        )
    return pointers_df.select("word", "root")
