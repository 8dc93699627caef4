"""A pair of tokenizers whose tokens map to byte sequences: a byte-level BPE (A) and a SentencePiece model (B)."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Pre-tokenization regex that splits text into words before byte-level BPE merges are applied.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the directory set by the TOKENIZER_DIR env var."""
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {default_name}"
        )
    return Path(path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name))


@dataclass(frozen=True)
class TokenizerPair:
    """The serialized models and id-to-bytes mappings of both tokenizers.

    Two tokens can only end at the same offset if one is a suffix of the other. ``links`` is the sorted array of
    all such pairs, encoded as ``a * len(b_bytes) + b``, and each link is identified by its index. The number of
    distinct links is therefore bounded by the vocabularies, regardless of corpus size.
    """

    a_file: str
    b_file: bytes
    a_bytes: tuple[bytes, ...]
    b_bytes: tuple[bytes, ...]
    # A's token-to-id mapping if merging by lowest id is equivalent to applying its merge list, otherwise None.
    a_ranks: dict[bytes, int] | None
    links: np.ndarray

    @classmethod
    def load(
        cls, byte_level_path: str | None = None, piece_path: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizer files. Only the driver needs access to them; their contents are shipped to tasks."""
        a_file = tokenizer_path(byte_level_path, BYTE_LEVEL_FILE).read_text(
            encoding="utf-8"
        )
        b_file = tokenizer_path(piece_path, PIECE_FILE).read_bytes()
        (a_bytes, a_ranks), b_bytes = _byte_level_vocabulary(a_file), _piece_vocabulary(
            b_file
        )
        pairs = {
            *_find_suffix_pairs(a_bytes, b_bytes),
            *((a, b) for b, a in _find_suffix_pairs(b_bytes, a_bytes)),
        }
        return cls(
            a_file,
            b_file,
            a_bytes,
            b_bytes,
            a_ranks,
            np.sort([a * len(b_bytes) + b for a, b in pairs]),
        )

    def link_numbers(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Return the indices in ``links`` of token pairs that end at the same offset."""
        return np.searchsorted(
            self.links, a_ids.astype(np.int64) * len(self.b_bytes) + b_ids
        )


class Encoders:
    """Per-task instances of both tokenizers. Special token strings are encoded as plain text."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._a_file = pair.a_file
        self._by_rank = pair.a_ranks and tiktoken.Encoding(
            "a", pat_str=WORD_PATTERN, mergeable_ranks=pair.a_ranks, special_tokens={}
        )
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pair.b_file)

    def a_ids(self, text: str) -> np.ndarray:
        """Encode the text with tokenizer A after prepending a space.

        Rank-based merging (tiktoken) is several times faster than using the merge list, but its regex fails
        on a million consecutive whitespace characters, so the merge list serves as a fallback.
        """
        try:
            if self._by_rank:
                return self._by_rank.encode_to_numpy(f" {text}", disallowed_special=())
        except ValueError:
            pass
        return np.array(
            self._by_merges.encode(f" {text}", add_special_tokens=False).ids, np.uint32
        )

    def b_ids(self, text: str) -> np.ndarray:
        """Encode the text with tokenizer B, which adds its own leading space."""
        return self._pieces.encode_as_numpy(text)

    @cached_property
    def _by_merges(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_level_vocabulary(
    tokenizer_json: str,
) -> tuple[tuple[bytes, ...], dict[bytes, int] | None]:
    """Return the bytes for each token id, plus the merge ranks if rank-based merging is supported.

    Visible Latin-1 characters map to their own byte; code points from U+0100 map to the remaining bytes in order.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped)}
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError("the first tokenizer must be a byte-level one")
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token_id, token in id_to_token.items()
    }
    ranks = (
        {token: token_id for token_id, token in id_to_bytes.items()}
        if _ids_follow_merge_order(tokenizer, config, id_to_token)
        else None
    )
    id_to_bytes |= added_tokens
    return (
        tuple(
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ),
        ranks,
    )


def _ids_follow_merge_order(
    tokenizer: tokenizers.Tokenizer, config: dict, id_to_token: dict[int, str]
) -> bool:
    """Return whether pre-tokenization is standard, ids follow merge order, and the merges reproduce every token."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    if (
        not is_standard
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids) and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in id_to_token.values()
    )


def _piece_vocabulary(model_proto: bytes) -> tuple[bytes, ...]:
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return tuple(
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece_id, piece in pieces
    )


def _find_suffix_pairs(
    tokens: tuple[bytes, ...], other_tokens: tuple[bytes, ...]
) -> list[tuple[int, int]]:
    """Return all (token id, other token id) pairs where the other token is a suffix of the token."""
    ids_by_token: dict[bytes, list[int]] = {}
    for token_id, token in enumerate(other_tokens):
        ids_by_token.setdefault(token, []).append(token_id)
    suffixes = (
        (token_id, token[start:])
        for token_id, token in enumerate(tokens)
        for start in range(len(token))
    )
    return [
        (token_id, other_id)
        for token_id, suffix in suffixes
        for other_id in ids_by_token.get(suffix, ())
    ]
