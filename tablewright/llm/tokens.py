"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

# Settings for a tokenizer that lowercases text, drops whitespace and splits after each run of letters.
_WORD_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Matches a run of Latin letters that the next character cannot extend or combine with.
_STEM = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])")

# Byte-level models map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}

# Per-task memory budget for the word cache, and Python's overhead per cache entry.
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path, which every executor must be able to read, and the end-of-document token id."""

    path: str
    end_id: int

    def load(self) -> "Encoder":
        """Load the tokenizer and return an encoder for use within a single task."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (_CachedWordEncoder if _supports_word_encoding(tokenizer) else Encoder)(
            tokenizer, self.end_id
        )


class Encoder:
    """Generic encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer = tokenizer
        self._end = _serialize_ids([end_id])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian 32-bit token ids, appending the end id but no other special tokens."""
        return [self._ids(text) + self._end for text in texts.to_pylist()]

    def _ids(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


class _CachedWordEncoder(Encoder):
    """Fast path for tokenizers with ``_WORD_SETTINGS`` that produces the same ids as ``Encoder``.

    Each distinct word is encoded once and cached. Runs of plain letters are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        super().__init__(tokenizer, end_id)
        self._model = tokenizer.model
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words = Words.of(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = pa.array(
            [self._memo.get(word) or self._learn(word) for word in unique_words],
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            words.offsets, ids_by_word.take(words.codes)
        )
        return [
            ids + self._end
            for ids in pc.binary_join(
                ids_by_text, pa.scalar(b"", pa.large_binary())
            ).to_pylist()
        ]

    def _learn(self, word: str) -> bytes:
        if not (stem_match := _STEM.match(word)):
            ids = self._ids(word)
        elif (stem := stem_match[0].lower()) == word:
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = _serialize_ids(
                [token.id for token in self._model.tokenize(byte_level_word)]
            )
        else:
            ids = self._memo.get(stem) or self._learn(stem)
            if suffix := word[stem_match.end() :]:
                ids += self._memo.get(suffix) or self._learn(suffix)
        self._memo[word] = ids
        self._memo_bytes += len(word) + len(ids) + _CACHE_ENTRY_BYTES
        return ids


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer matches ``_WORD_SETTINGS`` and no added token can span a split point."""
    steps = {name: getattr(tokenizer, name) for name in _WORD_SETTINGS}
    settings = {
        name: json.loads(step.__getstate__())
        for name, step in steps.items()
        if step is not None
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return settings == _WORD_SETTINGS and all(
        re.fullmatch(r"<\S*", token.content) for token in added_tokens
    )


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
