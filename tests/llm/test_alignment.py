"""Test token alignment against the tokenizer libraries and a token-by-token reference implementation."""

import hashlib
import json
import pickle
import re
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from wattshed.llm import queries
from wattshed.llm.alignment import (
    WindowAligner,
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from wattshed.llm.tokenizer_pair import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    Encoders,
    TokenizerPair,
    tokenizer_path,
)

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "naïve 日本語 🙂 İß ﬁ end",
    "  two  spaces \n\n and\ttabs \r\n",
    "it's <|endoftext|> <s> </s> <unk> <0x41> 12345.678",
    "x " * 40,
]


class ReferenceAligner:
    """Reference implementation that aligns one text at a time, without windowing or caching."""

    def __init__(self, byte_level_path=None):
        self.a = tokenizers.Tokenizer.from_file(
            str(tokenizer_path(byte_level_path, BYTE_LEVEL_FILE))
        )
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_path(None, PIECE_FILE))
        )

    def groups(self, text):
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(self.b.id_to_piece, b_ids)
        ]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return []
        a_index, b_index = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (a_encoding.tokens, b_bytes)
        )
        a_ids = a_encoding.ids
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
            for start, end in spans
        ]

    def written(self, text):
        return ";".join(
            "|".join(",".join(map(str, ids)) for ids in group)
            for group in self.groups(text)
        )

    def report(self, docs):
        aligned_docs = [(doc_id, text, self.groups(text)) for doc_id, text in docs]
        link_counts = Counter(
            (a[-1], b[-1]) for *_, groups in aligned_docs for a, b in groups
        )
        max_counts = Counter()
        for (_, b_id), count in link_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        return [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(groups),
                sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
                sum(link_counts[a[-1], b[-1]] for a, b in groups),
                (
                    hashlib.sha256(self.written(text).encode()).hexdigest()
                    if groups
                    else ""
                ),
            )
            for doc_id, text, groups in aligned_docs
        ]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def forgetful(pair):
    return WindowAligner(pair, capacity=20)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \n'ast▁é1.") | st.sampled_from(TOKENIZER_EDGE_CASES),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_matches_reference_regardless_of_cache_state(forgetful, plain, texts):
    assert forgetful.align(pa.array(texts, pa.string()))["groups"].to_pylist() == list(
        map(plain.written, texts)
    )


def test_repeated_windows_are_aligned_once(pair):
    aligner = WindowAligner(pair)
    aligner.align(pa.array(["the cat saw the cat", "the dog"]))
    aligner.align(pa.array(["dog saw cat"]))
    assert (aligner.seen, aligner.aligned) == (10, 4)


def test_aligns_long_texts_and_character_runs_without_truncation(pair, plain):
    texts = [generate_text(1, 60_000), "a" * 200_000, " " * 1_100_000 + "x"]
    assert WindowAligner(pair).align(pa.array(texts))["groups"].to_pylist() == [
        plain.written(text) for text in texts
    ]


def test_rank_based_bpe_matches_reference_across_unicode_scripts(pair, plain):
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x20000, 3))]
    text = "".join(f"a{character}'s\n\n{character}1" for character in characters)
    assert (
        pair.a_ranks
        and Encoders(pair).a_ids(text).tolist() == plain.a.encode(f" {text}").ids
    )


def test_falls_back_to_merge_rules_when_ids_are_not_in_merge_order(tmp_path):
    config = json.loads(tokenizer_path(None, BYTE_LEVEL_FILE).read_text("utf-8"))
    config["model"]["merges"] = config["model"]["merges"][:2000][::-1]
    path = tmp_path / "reordered.json"
    path.write_text(json.dumps(config))
    reordered_pair = TokenizerPair.load(str(path))
    text = generate_text(2, 300)
    assert reordered_pair.a_ranks is None
    assert WindowAligner(reordered_pair).align(pa.array([text]))[
        "groups"
    ].to_pylist() == [ReferenceAligner(path).written(text)]


def test_tokenizer_pair_sent_to_tasks_has_bounded_size(pair):
    assert len(pair.links) < 500_000 and len(pickle.dumps(pair)) < 10 << 20


def test_missing_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        TokenizerPair.load()


def test_edge_cases_and_duplicates_with_conflicting_columns_match_reference(
    spark, documents, plain, tmp_path
):
    docs = [
        *enumerate(TOKENIZER_EDGE_CASES),
        (None, "no id"),
        (3, "x"),
        (3, "another x"),
    ]
    add_conflicting_columns(documents(docs), "groups", "links", "n_a").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        rows(queries.token_alignments(spark, str(tmp_path))), plain.report(docs)
    )


def test_groups_parse_to_arrays_and_tied_links_all_rank_best(documents, pair, plain):
    texts = ["10", "20", None]
    aligned_df = align_tokens(documents(texts), pair).cache()
    assert [
        row[0]
        for row in aligned_df.orderBy("doc_id").select(parse_groups("groups")).collect()
    ] == [plain.groups(text) for text in texts]
    assert (
        rows(count_links(aligned_df, pair).drop("a_id"))
        == [(plain.b.piece_to_id("0"), 1, True)] * 2
    )
    scored_df = score_links(
        aligned_df, count_links(aligned_df.filter("doc_id = 0"), pair), pair
    )
    assert rows(scored_df.select("doc_id", "n_links", "n_best", "count_sum")) == [
        (0, 1, 1, 1),
        (1, 1, 0, 0),
        (2, 0, 0, 0),
    ]


def test_invalid_utf8_has_no_tokens_and_empty_input_returns_no_rows(documents, pair):
    # The text is deliberately corrupted for the test.
    corrupted_df = documents(["x"]).withColumn(
        "text", F.unhex(F.lit("61FF")).cast("string")
    )
    assert rows(align_tokens(corrupted_df, pair)) == [(0, 0, 0, 0, "", b"")]
    aligned_df = align_tokens(documents([]), pair)
    assert score_links(aligned_df, count_links(aligned_df, pair), pair).collect() == []


def test_alignment_query_matches_reference(spark, sample_dir, plain):
    docs = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert_same_rows(
        rows(queries.token_alignments(spark, sample_dir)), plain.report(docs)
    )
