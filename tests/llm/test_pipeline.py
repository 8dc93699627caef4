"""Tests for the corpus pipeline stages on synthetic documents. The insult is made-up test data."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    add_conflicting_columns,
)
from wattshed.llm.scratch import ScratchDir
from wattshed.llm.segmentation import decode, load_vocabulary
from wattshed.workspace import checkpoint

REPEATED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [(n, generate_text(n, 120), f"source {n % 3}") for n in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 40)} nitwit {generate_text(-n, 40)}", "source 0")
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "source 1"),
    (201, edited(CLEAN_DOCS[1][1], 0, 1), "source 1"),
    CLEAN_DOCS[2],
]
REPEATED_PASSAGE_DOCS = [
    (n, f"{generate_text(n, 80)}|{REPEATED_PASSAGE}", "source 2") for n in (300, 301)
]
EDGE_CASE_DOCS = [
    *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 400)),
    *[(None, generate_text("no id", 30), None)] * 2,
]


@pytest.fixture
def folder(spark, documents, tmp_path):
    documents(
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS
        + EDGE_CASE_DOCS
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, 1, int(n >= 100)) for n in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "score",
        "epoch",
        "removed",
        "content",
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.drop("in_mix").dtypes == input_dtypes
        docs_df = checkpoint(stage(spark, docs_df, folder))
        results.append(docs_df.collect())
    accepted, deduplicated, trimmed, mixed, encoded = results

    assert Counter(row.doc_id for row in accepted) == Counter(
        row[0]
        for row in CLEAN_DOCS + DUPLICATE_DOCS + REPEATED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in CLEAN_DOCS + REPEATED_PASSAGE_DOCS + EDGE_CASE_DOCS
    )
    assert {row.doc_id: row.text for row in trimmed} == {
        row.doc_id: row.text for row in deduplicated
    } | {301: generate_text(301, 80)}
    assert all(
        row.n_chars == len(row.text) and row.score == row.epoch == "extra"
        for row in trimmed + mixed
        if row.text
    )
    word_counts = [
        sum(len((row.text or "").encode().split()) for row in rows)
        for rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=4)
    assert Counter(row.doc_id for row in encoded if row.sample == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in encoded)


def test_end_to_end_run_encodes_long_text_and_resamples_each_epoch(
    spark, documents, folder
):
    long_text = generate_text("long", 30_000)
    documents([(500, long_text, "source 0")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    result = (
        decode(corpus_pipeline.run(spark, folder), load_vocabulary())
        .filter("doc_id IS NOT NULL")
        .collect()
    )
    samples_by_key = {(row.doc_id, row.epoch, row.sample): row for row in result}
    assert (
        len(samples_by_key) == len(result)
        and samples_by_key[500, 0, 0].text == long_text
    )
    assert not {row.doc_id for row in result} & {
        row[0] for row in TOXIC_DOCS + DUPLICATE_DOCS[:2]
    }
    epoch_pairs = [
        (samples_by_key[n, 0, 0], samples_by_key[n, 1, 0])
        for n in range(100)
        if (n, 1, 0) in samples_by_key
    ]
    assert any(a.text == b.text for a, b in epoch_pairs) and all(
        a.ids != b.ids for a, b in epoch_pairs
    )
    assert all(
        sum(span.length for span in row.places) == len(row.text.encode().split())
        for row in result
    )


def test_unmixed_documents_are_encoded_as_single_epoch(spark, documents, folder):
    encoded = corpus_pipeline.encode(
        spark, add_conflicting_columns(documents([None, ""]), "in_mix", "epoch"), folder
    )
    assert sorted(encoded.select("doc_id", "epoch", "places").collect()) == [
        (0, 0, None),
        (1, 0, None),
    ]


def test_empty_input_returns_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_scratch_tables_are_deleted_on_discard_or_job_failure(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    with pytest.raises(RuntimeError), ScratchDir(spark, "test") as scratch:
        discarded_df = scratch.store(spark.range(3))
        retained_df = scratch.store(spark.range(4))
        scratch.discard(discarded_df)
        assert (
            not any(path.exists() for path in get_input_paths(discarded_df))
            and retained_df.count() == 4
        )
        raise RuntimeError
    assert not any(path.exists() for path in get_input_paths(retained_df))
