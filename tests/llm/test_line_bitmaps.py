"""Test sorted-hash line deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from wattshed.llm import line_bitmaps, queries, statements
from wattshed.llm.arrays import lengths_to_bounds
from wattshed.llm.gap_codes import delta_encode, delta_decode
from wattshed.llm.line_bitmaps import LineDedupRule, drop_lines, build_keep_bitmaps

COPYRIGHT_NOTICE = "All rights reserved by the Made-up Publishing House"


def brute_force_dedup(docs, rule):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(
        set(docs), key=lambda doc: -doc[0] if rule.largest_id_wins else doc[0]
    ):
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalise_line(line)].append((doc_id, position))
    first_occurrences = {
        line: occurrences[0]
        for line, occurrences in occurrences_by_line.items()
        if len(line) >= rule.min_length
        and len({doc_id for doc_id, _ in occurrences}) >= rule.min_documents
    }

    def should_keep_line(doc_id, position, line):
        first = first_occurrences.get(normalise_line(line), (doc_id, position))
        return first[0] == doc_id and (rule.owner_keeps_all or first[1] == position)

    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep_line(doc_id, position, line)
        ]
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def run_dedup(docs, rule):
    return rows(
        drop_lines(docs, build_keep_bitmaps(docs, rule)).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    )


def corpus(seed):
    """Generate documents from boilerplate lines with skewed frequencies and varying case and padding."""
    rng = random.Random(seed)
    boilerplate = [
        COPYRIGHT_NOTICE,
        "",
        "É" * 40,
        "é" * 40,
        "é" * 39,
        *(generate_text(i, i % 14) for i in range(150)),
    ]

    def sample_line():
        text = boilerplate[int(len(boilerplate) * rng.random() ** 3)]
        return rng.choice(
            [
                text,
                text.upper(),
                f" \t{text}\r",
                f"\x0b{text}\x0c",
                f"\xa0{text}",
                f"{text}\x1f",
            ]
        )

    texts = ["\n".join(sample_line() for _ in range(i % 17)) for i in range(250)]
    return list(enumerate([*EDGE_CASE_TEXTS, "\n\n", *texts]))


@examples(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**40) | st.integers(0, 300)).map(sorted), min_size=1
    )
)
def test_delta_encoding_round_trips_sorted_integers(sorted_lists):
    values = np.array(sum(sorted_lists, []), np.int64)
    bounds = lengths_to_bounds([len(row) for row in sorted_lists])
    decoded, decoded_bounds = delta_decode(delta_encode(values, bounds))
    assert (decoded.tolist(), decoded_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


@pytest.mark.parametrize(
    "rule, batch_rows",
    [
        (queries.BOILERPLATE_RULE, 3),
        (LineDedupRule(), 10_000),
        (LineDedupRule(min_length=0, min_documents=30), 7),
    ],
)
def test_results_match_brute_force_regardless_of_partitioning(
    documents, settings, rule, batch_rows
):
    settings(
        {
            "spark.sql.shuffle.partitions": 37,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    docs = corpus(batch_rows) + corpus(batch_rows)[:40]
    expected = brute_force_dedup(docs, rule)
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(run_dedup(documents(docs), rule), expected)


def test_hot_key_is_spread_across_partitions_with_few_undecided_rows(
    documents, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    checkpoints = []
    original_checkpoint = line_bitmaps.checkpoint
    monkeypatch.setattr(
        line_bitmaps,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    bitmaps_df = build_keep_bitmaps(
        documents([COPYRIGHT_NOTICE] * 4000), queries.BOILERPLATE_RULE
    )
    assert rows(bitmaps_df.filter("n_dropped = 0").select("doc_id")) == [(3999,)]
    assert max(checkpoints[-1].rdd.glom().map(len).collect()) < 1000
    assert checkpoints[-1].filter("undecided").count() == 8 * 5


def test_long_text_bitmap_is_run_length_encoded(documents):
    text = "\n".join(
        ["own"] + [COPYRIGHT_NOTICE] * 200_000 + [f"line {i}" for i in range(300)]
    )
    docs = documents([COPYRIGHT_NOTICE, text])
    bitmaps_df = build_keep_bitmaps(docs).cache()
    keep_bitmap = bitmaps_df.filter("doc_id = 1").first().keep
    assert len(keep_bitmap) == 6
    assert delta_decode(pa.array([bytes(keep_bitmap)]))[0].tolist() == [
        1,
        200_001,
        200_301,
    ]
    assert drop_lines(docs, bitmaps_df).filter(
        "doc_id = 1"
    ).first().text == text.replace(f"{COPYRIGHT_NOTICE}\n", "")


def test_null_ids_rank_last_and_texts_sharing_an_id_are_distinct_documents(documents):
    docs = documents([(None, "a\nb"), (7, "a\nc"), (7, "c\nd"), (None, "a\nb")])
    for rule in (LineDedupRule(), LineDedupRule(largest_id_wins=True)):
        result = run_dedup(docs, rule)
        assert result[:2] == [(None, "b", 2, 1)] * 2
        assert sorted(
            line for _, text, *_ in result[2:] for line in text.split("\n")
        ) == ["a", "c", "d"]


def test_stale_bitmap_leaves_text_unchanged(documents):
    bitmaps_df = build_keep_bitmaps(documents(["a", "a\nb"]))
    result = drop_lines(documents(["a", "new\na\nb"]), bitmaps_df)
    assert rows(result.select("text", "n_dropped")) == [("a", 0), ("new\na\nb", None)]


def test_conflicting_columns_pass_through_and_empty_input_returns_no_rows(documents):
    docs = add_conflicting_columns(
        documents(["a", "A\nb"]), "fingerprint", "keep", "high", "position", "n_lines"
    )
    result = drop_lines(docs, build_keep_bitmaps(docs))
    assert result.columns == [*docs.columns, "n_dropped"]
    assert rows(result.select("text", "keep", "n_lines")) == [
        ("a", "extra", 1),
        ("b", "extra", 2),
    ]
    assert run_dedup(documents([]), LineDedupRule()) == []


def test_boilerplate_query_matches_reference_sql(spark, sample_dir, stated):
    result = rows(queries.boilerplate_lines(spark, sample_dir))
    assert_same_rows(result, stated(statements.BOILERPLATE_LINES_SQL))
    assert any(n_dropped for _, _, n_dropped, _ in result)
