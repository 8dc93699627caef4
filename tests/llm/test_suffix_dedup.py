"""Tests for byte-level substring deduplication, checked against a brute-force sliding-window index."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows
from wattshed.llm import parcels, prefix_doubling
from wattshed.llm.queries import repeated_bytes
from wattshed.llm.statements import REPEATED_BYTES_SQL
from wattshed.llm.suffix_dedup import remove_repeats


def brute_force_dedup(docs, width):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def collect_results(result):
    return [
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept_bytes))
        for r in result.collect()
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(documents):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [generate_text(n, 80) for n in range(20)] + [
        f"{generate_text(n, 9)} {passage} {generate_text(-n, 7)}" for n in range(30, 60)
    ]
    texts += (
        [edited(texts[3], n, 3) for n in range(10)]
        + [texts[5]] * 4
        + [long_text, edited(long_text, 1, 40)]
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "b" * 200,
        "é" + "z" * 49,
        "©" + "z" * 49,
    ]
    docs = list(zip(random.Random(1).sample(range(-50, 500), len(texts)), texts))
    docs += [
        docs[0],
        docs[25],
        (None, texts[0]),
        (None, generate_text("own", 30)),
        (900, generate_text("own", 30)),
    ]
    docs += [
        (901, generate_text("twin", 30)),
        (901, generate_text("twin", 40)),
        (902, generate_text("twin", 35)),
    ]
    df = add_conflicting_columns(
        documents(docs), "digest", "spans", "n_bytes", "origin", "cut"
    )
    result = remove_repeats(df, block_bytes=30_000)
    assert_same_rows(collect_results(result), list(brute_force_dedup(docs, 50)))
    assert result.columns == [*df.columns, "removed", "kept_bytes"]


@pytest.mark.parametrize(
    ("width", "seed_bytes", "shuffle_bytes"),
    [(13, 1, None), (16, 8, 30_000), (1, 8, None)],
)
def test_two_letter_alphabet_matches_brute_force(
    documents, width, seed_bytes, shuffle_bytes
):
    rng = random.Random(width)
    docs = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(80)]
    settings = {
        "min_bytes": width,
        "seed_bytes": seed_bytes,
        "block_bytes": 257,
        "shuffle_bytes": shuffle_bytes,
    }
    assert_same_rows(
        collect_results(remove_repeats(documents(docs), **settings)),
        list(brute_force_dedup(docs, width)),
    )


def test_matches_do_not_cross_documents_and_partial_characters_are_dropped(documents):
    texts = [
        "0123abcd",
        "efgh4567",
        "abcdefgh",
        "0123abcd",
        "xxefgh4567",
        "é7654321",
        "x©7654321y",
        None,
    ]
    result = (
        remove_repeats(documents(texts), min_bytes=8, seed_bytes=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        *texts[:3],
        "",
        "xx",
        "é7654321",
        "xy",
        None,
    ]
    assert result[6].kept_bytes == b"x\xc2y"


def test_splitting_multibyte_characters_leaves_valid_utf8(documents):
    # The characters share leading or trailing bytes, so duplicate spans start and end mid-character.
    rng = random.Random(4)
    docs = [
        (n, "".join(rng.choices("aé©Ã€₩⊬😀😩🙀\U0005f600", k=rng.randint(0, 12))))
        for n in range(120)
    ]
    expected = list(brute_force_dedup(docs, 7))
    result = remove_repeats(documents(docs), min_bytes=7)
    assert_same_rows(collect_results(result), expected)
    for (_, text), (_, size, spans, _), row in zip(
        docs, expected, result.orderBy("doc_id").collect()
    ):
        offsets = [0, *(offset for span in spans for offset in span), size]
        segments = [
            text.encode()[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert row.text == "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def test_removes_many_spans_from_long_text(documents):
    numbers = [f"<{n:020d}>" for n in range(100_000)]
    result = remove_repeats(
        documents(["repeated", "repeated".join(numbers)]), min_bytes=8
    )
    assert tuple(
        result.filter("doc_id = 1").selectExpr("size(removed)", "text").first()
    ) == (99_999, "".join(numbers))


def test_keeps_both_texts_on_prefix_hash_collision(documents):
    # The second prefix is crafted to have the same 64-bit fingerprint as the first.
    texts = [
        f"{prefix}ouvjcuukzqlrnkrrpacmcuiyfdersdkvwj"
        for prefix in ("the quick brown ", "jqnbklhdQw1p8cNr")
    ]
    texts += [
        f"{texts[1][:49]}!",
        f"!{texts[1][1:]}",
        f"{texts[0][:49]}!",
        f"?{texts[0][1:]}",
    ]
    assert [
        row.text for row in remove_repeats(documents(texts)).orderBy("doc_id").collect()
    ] == texts


def test_multi_hop_routing_of_keys_and_ranks_matches_brute_force(
    documents, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "RECORDS_PER_ADDRESS", 300)
    docs = [(n, edited(generate_text(n % 5, 40), n, 2)) for n in range(30)]
    result = remove_repeats(documents(docs), min_bytes=20, block_bytes=400)
    assert_same_rows(collect_results(result), list(brute_force_dedup(docs, 20)))


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).count() == 0


def test_keys_with_colliding_hashes_are_grouped_separately(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "_hashes", lambda keys: keys[0] << 63)
    keys = list(np.random.default_rng(0).integers(0, 4, (2, 200)).astype(np.uint64))
    order, bounds = prefix_doubling._sort_and_group_keys(keys)
    groups = np.split(order, bounds[1:-1])
    assert len(groups) == 16
    assert all(
        len({(keys[0][i], keys[1][i]) for i in group}) == 1
        and (np.diff(group) > 0).all()
        for group in groups
    )


def test_query_matches_reference_sql(spark, sample_dir, stated):
    assert_same_rows(
        rows(repeated_bytes(spark, sample_dir)), stated(REPEATED_BYTES_SQL)
    )
