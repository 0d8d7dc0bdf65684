"""Batched text normalisation and pre-tokenization for byte-pair encoding (BPE).

Unicode data varies by version, so each character's class and lowercase form are looked up once in the ``tokenizers``
library, which defines the tokenizer file format. The splitting itself uses vectorised operations on byte arrays.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers

# Split pattern for vocabularies with an end-of-word suffix; it drops whitespace. The other supported pattern is the
# byte-level pre-tokenizer's built-in one, which attaches a space to the following word.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_LETTER, _NUMBER, _SPACE, _OTHER, _BORDER = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_ASCII = bytes(range(128))
_INVALID_UTF8_BYTE = b"\xff"


@cache
def _build_removal_normalizer(pattern: str) -> tokenizers.normalizers.Normalizer:
    return tokenizers.normalizers.Replace(tokenizers.Regex(pattern), "")


@cache
def _classify_code_point(code_point: int) -> int:
    matches = (
        char_class
        for char_class, pattern in _CLASS_PATTERNS.items()
        if not _build_removal_normalizer(pattern).normalize_str(chr(code_point))
    )
    return next(matches, _OTHER)


@cache
def _has_consistent_lowercase(character: str) -> bool:
    return (
        tokenizers.normalizers.Lowercase().normalize_str(character) == character.lower()
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    table = bytes(map(_classify_code_point, _ASCII)).ljust(256, bytes([_BORDER]))
    classes = np.frombuffer(bytearray(data.translate(table)), np.uint8)
    if non_ascii := data.translate(None, _ASCII + _INVALID_UTF8_BYTE).decode():
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
        lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(lookup)
        lookup[unique_code_points] = [
            _classify_code_point(code_point)
            for code_point in unique_code_points.tolist()
        ]
        byte_widths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
        classes[np.frombuffer(data, np.int8) < -1] = np.repeat(
            lookup[code_points], byte_widths
        )
    return classes


class PreTokenizer:
    """Applies the normaliser and pre-tokenizer of a tokenizer definition."""

    def __init__(self, spec: dict) -> None:
        *splits, byte_level = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", [spec["pre_tokenizer"] or {}]
        )
        expected_split = {
            "type": "Split",
            "pattern": {"Regex": _BARE_WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        self.drops_space = not byte_level.get("use_regex", True)
        if (
            byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or splits != ([expected_split] if self.drops_space else [])
        ):
            raise ValueError(
                f"not supported in a tokenizer: the pre-tokenizer {spec['pre_tokenizer']}"
            )

        normalizer = spec["normalizer"]
        self.steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        minimal_spec = {
            "normalizer": normalizer,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_spec)
        ).normalizer
        self._only_lowers = self.drops_space and self.steps == [
            _NFC,
            _COLLAPSE_WHITESPACE,
            _LOWERCASE,
        ]

    def normalize(self, data: bytes) -> bytes:
        """Return valid UTF-8 with the same words as the normalised text. Invalid bytes are replaced with U+FFFD."""
        text = data.decode(errors="replace")
        if not self.steps:
            return text.encode()
        non_ascii = set(data.translate(None, _ASCII).decode(errors="replace"))
        if (
            self._only_lowers
            and unicodedata.is_normalized("NFC", text)
            and all(map(_has_consistent_lowercase, non_ascii))
        ):
            # The tokenizers library lowercases each character independently, while Python special-cases a final sigma.
            return text.replace("Σ", "σ").lower().encode()
        return self._normalizer.normalize_str(text).encode()

    def cut(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded words.

        Return the distinct words, the dictionary index of each occurrence, and each text's start offset into those
        indices, followed by the last text's end offset.
        """
        data = _INVALID_UTF8_BYTE.join(
            [b"", *map(self.normalize, texts), _INVALID_UTF8_BYTE]
        )
        byte_values = np.frombuffer(data, np.uint8)
        classes = _classify_bytes(data)
        starts = self._word_starts(byte_values, classes)
        is_separator = classes == _BORDER
        text_boundaries = np.flatnonzero(is_separator)[:-1]
        if self.drops_space:
            is_separator |= classes == _SPACE

        is_word = ~is_separator[starts]
        buffers = [
            np.packbits(is_word, bitorder="little"),
            np.append(starts, len(data)),
            data,
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), list(map(pa.py_buffer, buffers))
        )
        words = words.dictionary_encode()
        return (
            words.dictionary,
            words.indices.drop_null().to_numpy(),
            starts[is_word].searchsorted(text_boundaries),
        )

    def _word_starts(self, byte_values: np.ndarray, classes: np.ndarray) -> np.ndarray:
        is_start = np.append(True, classes[1:] != classes[:-1])
        if self.drops_space:
            is_start |= (classes == _NUMBER) & (byte_values >> 6 != 0b10)
        else:
            is_last_space = np.append(
                (classes[:-1] == _SPACE) & is_start[1:] & (classes[1:] != _BORDER),
                False,
            )
            is_start[1:] &= (byte_values[:-1] != ord(" ")) | (classes[1:] == _BORDER)
            while (is_continuation := is_last_space & (byte_values >> 6 == 0b10)).any():
                is_last_space = is_last_space & ~is_continuation | np.roll(
                    is_continuation, -1
                )
            is_start |= is_last_space
        apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[byte_values[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start)
