import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from roadtoll.sources.files import Folder
from roadtoll.sources.scratch import materialize, materialize_and_clean_shuffle
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    random_text,
    write_docs,
)


def write_inputs(folder, docs: list, labels: dict[int, int]) -> str:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), folder / "labels.parquet")
    return write_docs(folder, docs)


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 100) for doc_id in range(200)} | dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(rng, 30_000)], 500)
    )
    # The insult and the password are synthetic test data.
    toxic = {
        doc_id: f"{random_text(rng, 50)} zork {random_text(rng, 50)}"
        for doc_id in range(200, 260)
    }
    unique_text = random_text(rng, 80)
    passage = " ".join(words(clean[3])[:60])
    duplicates = {300: clean[1], 301: apply_random_edits(rng, clean[2], 1)}
    with_repeats = {302: f"{passage} {unique_text}", 303: passage}
    with_secrets = {304: "log in with password=tr0ub4dor today"}
    texts = clean | toxic | duplicates | with_repeats | with_secrets
    docs = [*texts.items(), (5, clean[5]), (None, "no id")]
    folder = write_inputs(
        tmp_path, docs, dict.fromkeys(range(200), 0) | dict.fromkeys(toxic, 1)
    )

    expected_by_stage = [
        clean | duplicates | with_repeats | with_secrets | {None: "no id"},
        clean | with_repeats | with_secrets,
        clean | {302: unique_text} | with_secrets,
        final_texts := clean
        | {302: unique_text, 304: "log in with password=<secret> today"},
    ]
    df = create_docs_df(spark, docs)
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        df = materialize(stage(spark, df, folder))
        assert df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        assert dict(collect_sorted_rows(df, "doc_id", "text")) == expected, name
        assert df.filter("NOT n_chars <=> length(text)").isEmpty()
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, df, folder)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(words(text)) for doc_id, text in final_texts.items()
    }


def test_training_sequences_contain_token_ids_of_cleaned_texts(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(1)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    clean = {doc_id: random_text(rng, 8) for doc_id in range(30)}
    # The password is synthetic test data.
    docs = [
        *clean.items(),
        (40, clean[1]),
        (41, "my password=tr0ub4dor"),
        (42, None),
        (43, ""),
    ]
    sequences_df = corpus_pipeline.build_training_sequences(
        spark, write_inputs(tmp_path, docs, {}), path, capacity=128
    )
    actual = sorted(
        (doc_id, row.ids[start:end])
        for row in sequences_df.collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    tokenizer = Tokenizer.from_file(path)
    expected_texts = clean | {41: "my password=<secret>"}
    assert actual == [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected_texts.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_inputs(tmp_path, [], {})))
        == []
    )


def test_deletes_stage_files_after_next_stage_is_written(spark, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    output_counts = []
    monkeypatch.setattr(
        "roadtoll.sources.scratch._shared_folder",
        lambda _: Folder(spark, str(shared_dir)),
    )

    def stage_spy(_spark, docs_df, _folder):
        output_counts.append(len(list(shared_dir.glob("*/rows-0"))))
        return materialize_and_clean_shuffle(docs_df)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage_spy)] * 4)
    result_df = corpus_pipeline.run(spark, write_docs(tmp_path, [(1, "one")]))
    assert output_counts == [0, 1, 1, 1] and collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == [(1, "one")]
