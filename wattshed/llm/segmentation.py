"""SentencePiece encoding by sampling without replacement, and decoding.

Training on multiple segmentations of a text makes a model robust to how words are tokenized (Kudo,
"Subword regularization", 2018). Each row is seeded with a hash of its key, so sampling is deterministic
across task retries and reruns. Encoding and decoding each take a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    to_list_column,
    text_chunk_slices,
)
from wattshed.llm.lattice import Lattice, Trie, Vocabulary, gumbel_top_k, log_inclusion
from wattshed.llm.tokenizer_pair import PIECE_FILE, SPACE_MARK, tokenizer_path

CHUNK_BYTES = 1 << 20
SAMPLES_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model with byte fallback, by default from TOKENIZER_DIR.

    Unigram model scores are log-probabilities. BPE models only have merge ranks, so frequencies are
    estimated with Zipf's law. Only the driver reads the file; the vocabulary is shipped to tasks.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_path(path, PIECE_FILE))
    )
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it cannot encode every text"
        )
    pieces = [
        (
            b""
            if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
        )
        for i in ids
    ]
    for value, byte_id in enumerate(byte_ids):
        pieces[byte_id] = bytes([value])
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.rint(scores)).all():
        frequencies = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(frequencies / frequencies.sum())
    leading_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
    return Vocabulary(tuple(pieces), scores, np.array(byte_ids), leading_space)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    samples: int = 2,
    alpha: float = 0.5,
    key: Column | None = None,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text in ``docs`` (doc_id, text), one row per sample.

    Returns the ``keep`` columns; ``sample``, the zero-based draw index; the piece ``ids``; their ``log_prob``
    over all segmentations, with scores scaled by ``alpha``; ``log_inclusion``, the log inclusion probability,
    used to weight samples for unbiased sums; and ``round_trip``, whether the ids decode to the original
    text. Texts are not normalised, so ``round_trip`` should always be true. Other columns are ignored.

    A text with too few segmentations returns all of them, each with ``log_inclusion`` 0. An empty text yields
    one row with empty ids, and a null text yields one row with null ids. Sampling depends only on the text,
    ``seed`` and ``key`` (nullable, defaults to doc_id), so duplicate rows get identical samples.
    Empty input yields empty output. Texts are never truncated, but very long runs of one character are slow to encode.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    row_seed = F.xxhash64("doc_id" if key is None else key, F.lit(seed))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(vocabulary)
        pieces = pa.array(vocabulary.pieces)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_chunk_slices(batch["text"], CHUNK_BYTES)
        ):
            data, bounds = flatten_bytes(chunk["text"])
            if vocabulary.leading_space:
                non_empty = np.diff(bounds) > 0
                data = np.insert(data, bounds[:-1][non_empty], 0x20)
                bounds = bounds + lengths_to_bounds(non_empty)
            lattice = Lattice(data, bounds, vocabulary, trie, alpha)
            segmentations, thresholds = gumbel_top_k(
                lattice, chunk["seed"].to_numpy(), samples
            )
            for sample_index, sample in enumerate(segmentations):
                texts = chunk["text"].take(sample.texts)
                ids = to_list_column(
                    sample.ids,
                    sample.bounds,
                    texts.is_null().to_numpy(zero_copy_only=False),
                )
                decoded = _decode_to_bytes(ids, pieces, vocabulary.leading_space)
                yield pa.record_batch(
                    {
                        **{name: chunk[name].take(sample.texts) for name in keep},
                        "sample": np.full(len(texts), sample_index, np.int32),
                        "ids": ids,
                        "log_prob": sample.log_probs,
                        "log_inclusion": log_inclusion(
                            sample.log_probs, thresholds[sample.texts]
                        ),
                        "round_trip": pc.equal(
                            decoded, texts.cast(pa.binary())
                        ).fill_null(True),
                    }
                )

    schema = StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(SAMPLES_SCHEMA)]
    )
    return docs.select(*keep, F.col("text"), row_seed.alias("seed")).mapInArrow(
        encode_batches, schema
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null ``ids`` array yields a null text. Control ids, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD. Empty input yields empty output.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(vocabulary.pieces)
        for ids in batches:
            texts = _decode_to_bytes(ids, pieces, vocabulary.leading_space).to_pylist()
            yield pa.array(
                [
                    None if text is None else text.decode(errors="replace")
                    for text in texts
                ],
                pa.string(),
            )

    return df.withColumn("text", decode_ids("ids"))


def _decode_to_bytes(ids: pa.Array, pieces: pa.Array, leading_space: bool) -> pa.Array:
    flat_ids = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(pieces))
    )
    data, piece_bounds = flatten_bytes(
        pieces.take(pc.if_else(in_vocabulary, flat_ids, None))
    )
    bounds = piece_bounds[
        lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    ]
    if leading_space:
        has_space = np.diff(bounds) > 0
        has_space[has_space] = data[bounds[:-1][has_space]] == 0x20
        data = np.delete(data, bounds[:-1][has_space])
        bounds = bounds - lengths_to_bounds(has_space)
    return pc.if_else(ids.is_valid(), to_binary_column(data, bounds), None)
