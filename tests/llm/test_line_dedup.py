"""Tests for line, sentence and paragraph deduplication."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support.compare import assert_same_rows
from wattshed.llm import line_dedup
from wattshed.llm.line_dedup import remove_repeated_units
from wattshed.llm.queries import line_deduplication, read_table
from wattshed.llm.scratch import ScratchDir


def brute_force_dedup(docs, sentences=False):
    def normalize(unit):
        return " ".join(re.findall(r"(?:[^\W_]|\u0307)+", unit.lower()))

    def find_lines(text):
        return list(re.finditer(r"[^\n]*\n|[^\n]+", text or ""))

    def find_sentence_spans(line):
        body = line[0].removesuffix("\n")
        boundaries = (
            sorted(
                {
                    0,
                    len(body),
                    *(match.end() for match in re.finditer(r"[.!?] +", body)),
                }
            )
            if sentences
            else []
        )
        return [(a + line.start(), b + line.start()) for a, b in pairwise(boundaries)]

    def find_spans_to_remove(kind, text, spans, min_chars):
        normalized = [normalize(text[a:b]) for a, b in spans]
        states = ""
        to_remove = set()
        for span, unit in zip(spans, normalized):
            seen[kind, unit] += 1
            states += " " if not unit else "r" if seen[kind, unit] > 1 else "n"
            if kind == "line" and states[-1] == "r" and line_counts[unit] >= 10:
                to_remove.add(span)
        for run in re.finditer(r"r(?: *r)*", states):
            if (
                seen["text", text] > 1
                or len(normalize(" ".join(normalized[run.start() : run.end()])))
                >= min_chars
            ):
                to_remove.update(
                    spans[run.start() : run.end()] if "n" in states else spans
                )
        return to_remove

    seen = Counter()
    line_counts = Counter(
        normalize(line[0]) for _, text in docs for line in find_lines(text)
    )
    for doc_id, text in sorted(docs):
        seen["text", text] += 1
        lines, removed = find_lines(text), []
        removed_lines = find_spans_to_remove(
            "line", text, [line.span() for line in lines], 20
        )
        removed_sentences = find_spans_to_remove(
            ".",
            text,
            [span for line in lines for span in find_sentence_spans(line)],
            40,
        )
        for line in lines:
            removed += (
                [line.span()]
                if line.span() in removed_lines
                else sorted(removed_sentences.intersection(find_sentence_spans(line)))
            )
        offsets = [0, *(offset for span in removed for offset in span), None]
        yield doc_id, text and "".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        ), removed


def collect_results(result):
    return [
        (row.doc_id, row.text, [tuple(span) for span in row.removed])
        for row in result.collect()
    ]


def test_frequent_lines_and_edge_cases_match_brute_force(documents):
    rng = random.Random(0)
    lines = [generate_text(n, n % 9) for n in range(60)] + [
        "🙂 " + generate_text(1000, 8)
    ] * 30
    formatters = (str, str.upper, lambda line: f"  {line.replace(' ', ' , ')}!\r")
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=k))
        for k in [*range(40), 9000]
    ]
    docs = list(enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]))
    df = add_conflicting_columns(documents(docs), "doc", "kept", "removed", "cut")
    result = remove_repeated_units(df)
    assert_same_rows(collect_results(result), list(brute_force_dedup(docs)))
    assert result.columns == df.columns


def test_sentence_dedup_removes_repeated_passage_within_line(documents):
    passage = generate_text("passage", 60)
    texts = [
        *(
            f"{generate_text(n, 24)} {passage} {generate_text(-n, 5)}\nend"
            for n in (1, 2)
        ),
        "a.b" * 100_000,
        "Wait... what?!  Oh.",
    ]
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS, *texts]))
    result = collect_results(
        remove_repeated_units(documents(docs), {"line": 20, "sentence": 40})
    )
    assert_same_rows(result, list(brute_force_dedup(docs, sentences=True)))
    assert [text for _, text, _ in sorted(result)[:2]] == [
        texts[0],
        f"{generate_text(2, 24)} {generate_text(-2, 5)}\nend",
    ]


def collect_deduplicated_texts(docs_df, units):
    return [
        text
        for _, text, _ in sorted(collect_results(remove_repeated_units(docs_df, units)))
    ]


@pytest.mark.parametrize("units", [{"line": 20}, {"line": 20, "sentence": 40}])
def test_removes_repeated_run_of_short_lines_but_keeps_isolated_repeats(
    documents, units
):
    menu = "Soup\nBread\n\nApple pie\n---\nTea\n"
    texts = [
        f"one\n{menu}two",
        f"three\n\n{menu}\nfour",
        "five\nTea\nsix\nSoup\nBread\nseven",
        "Tea",
    ]
    assert collect_deduplicated_texts(documents(texts), units) == [
        texts[0],
        "three\n\n\nfour",
        *texts[2:],
    ]


def test_removes_short_sentences_within_repeated_passage(documents):
    passage = "It rained. We ran. The bus had left. So we walked home. "
    texts = [f"One. {passage}Two.", f"Three. {passage}Four.", "Five. We ran. Six."]
    assert collect_deduplicated_texts(
        documents(texts), {"line": 20, "sentence": 40}
    ) == [texts[0], "Three. Four.", texts[2]]


def test_empties_exact_duplicates_regardless_of_length(documents):
    texts = ["hi", "{\na\nb\n}\n", "\n\n"]
    assert collect_deduplicated_texts(
        documents(texts * 2), {"line": 20, "sentence": 40}
    ) == [*texts, "", "", "\n\n"]


@pytest.mark.parametrize(
    "phrase", ["All rights reserved.", "Advertisement", "版权所有未经许可不得转载"]
)
def test_removes_short_phrase_at_boilerplate_threshold(documents, phrase):
    docs = [
        (n, f"a{n}\n{phrase}\nb{n}\n}}\nc{n}" + "\nsee you" * (n > 0))
        for n in range(10)
    ]
    docs += [docs[-1]] * 3
    expected = [text.replace(f"{phrase}\n", "") if n else text for n, text in docs]
    assert (
        collect_deduplicated_texts(documents(docs), {"sentence": 40, "line": 20})
        == expected
    )


def test_paragraph_dedup_prioritizes_rank_over_id(documents):
    docs_df = documents(
        [
            (1, "own\n\nOne\ntwo.\n \n\nend", "forum"),
            (2, "one two\n\n  last", "books"),
            (0, "end", None),
        ]
    )
    result = remove_repeated_units(docs_df, {"paragraph": 1}, rank=F.col("source"))
    assert sorted(collect_results(result)) == [
        (0, "", [(0, 3)]),
        (1, "own\n\nend", [(5, 17)]),
        (2, "one two\n\n  last", []),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(documents):
    docs_df = documents(
        [(None, "a\nb"), (5, "a\na"), (5, "a\na"), (7, "c\nd"), (7, "c\ne")]
    )
    result = collect_results(remove_repeated_units(docs_df, {"line": 1}))
    assert_same_rows(
        [row[:2] for row in result if row[0] != 7],
        [(None, "b"), (5, "a\n"), (5, "a\n")],
    )
    assert sum(text.count("c") for _, text, _ in result) == 1


def test_offsets_are_correct_with_mixed_delimiters_and_multibyte_characters(
    documents, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PORTION_UNITS", 50)
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n\n",
        "\r\n",
        ". ",
        "!  ",
        "?",
        " ",
        "}",
        "é",
        "字",
        "🙂",
        "ja",
        "grüße aus dem schönen süden",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    docs = list(
        enumerate(
            [
                *texts,
                *texts[::20],
                "Ünd wieder. Ünd noch einmal.\n" * 30_000 + "\n" * 100_000,
            ]
        )
    )
    result = remove_repeated_units(
        documents(docs), {"sentence": 40, "line": 20}, rank=F.col("doc_id")
    )
    assert_same_rows(
        collect_results(result), list(brute_force_dedup(docs, sentences=True))
    )


def test_invalid_utf8_does_not_shift_removed_spans(spark):
    # The texts deliberately contain invalid UTF-8.
    raw_df = spark.createDataFrame(
        [(1, b"\xff one\nsame\n"), (2, b"\xff two\nsame\nend")],
        "doc_id long, text binary",
    )
    result = remove_repeated_units(
        raw_df.withColumn("text", F.col("text").cast("string")), {"line": 1}
    )
    expected = [
        (1, b"\xff one\nsame\n", []),
        (2, "\ufffd two\nend".encode(), [(6, 11)]),
    ]
    assert (
        sorted(collect_results(result.withColumn("text", F.col("text").cast("binary"))))
        == expected
    )


def test_plan_splits_once_removes_spans_without_python_and_avoids_sort_aggregate(
    spark, documents, tmp_path, monkeypatch
):
    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    documents(["one\ntwo", "two"]).write.parquet(f"{tmp_path}/texts")
    plans, original_store = [], ScratchDir.store
    monkeypatch.setattr(
        ScratchDir,
        "store",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_store(scratch, df),
    )
    removal_plan = get_physical_plan(
        remove_repeated_units(
            spark.read.parquet(f"{tmp_path}/texts"), {"line": 20, "sentence": 40}
        )
    )
    all_plans = "".join([*plans, removal_plan])
    assert (
        all_plans.count("text:string"),
        all_plans.count("regexp_extract_all"),
        all_plans.count("regexp_replace"),
    ) == (2, 2, 2)
    assert "SortAggregate" not in all_plans and not re.search(
        "Python|Arrow", removal_plan
    )


def test_empty_input_returns_no_rows_and_unknown_unit_raises(documents):
    assert remove_repeated_units(documents([])).count() == 0
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_units(documents([]), {"word": 1})


def test_query_matches_brute_force(spark, sample_dir):
    docs = [
        tuple(row)
        for row in read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    assert_same_rows(
        collect_results(line_deduplication(spark, sample_dir)),
        list(brute_force_dedup(docs, sentences=True)),
    )
