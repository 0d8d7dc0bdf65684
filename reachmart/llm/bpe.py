"""Byte-pair encoding (BPE) and decoding of documents. See ``prefix_encoder`` for the algorithm.

Token ids are packed into binary columns as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.llm.frames import with_computed_columns, to_utf8_bytes
from reachmart.llm.prefix_encoder import CODE_POINT_TO_BYTE, PrefixEncoder
from reachmart.llm.words import PreTokenizer

ID_TYPE = np.dtype("<u4")
MAX_DEFINITION_BYTES = 64 << 20

# Each distinct word in a batch is encoded once, so larger batches cost less per byte.
BATCH_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Tokenizer:
    """Byte-level BPE tokenizer built from a ``tokenizers`` JSON definition, with an optional end-of-word suffix."""

    def __init__(self, definition: str, extra_specials: Sequence[str] = ()) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._encoder = PrefixEncoder(
            vocabulary, merges, spec["model"].get("end_of_word_suffix") or ""
        )
        self._cutter = PreTokenizer(spec)

        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*vocabulary.values(), *self.specials.values()]) + 1
        for content in extra_specials:
            if content not in self.specials:
                self.specials[content], self.size = self.size, self.size + 1
        self._special_ids = {
            text.encode(): np.array(token, ID_TYPE).tobytes()
            for text, token in self.specials.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        has_decoder = spec["decoder"] is not None
        alters_text = (
            self._cutter.steps
            or self._cutter.drops_space
            or self._encoder.marks_word_ends
        )
        self.lossless = has_decoder and not alters_text
        pieces = [b""] * self.size
        for text, token in vocabulary.items():
            pieces[token] = (
                text.translate(CODE_POINT_TO_BYTE).encode("latin-1")
                if has_decoder
                else text.encode()
            )
        for text, token in self.specials.items():
            pieces[token] = text.encode()
        self._pieces = pa.array(pieces, pa.large_binary())
        self._separator = pa.scalar(b"" if has_decoder else b" ", pa.large_binary())
        self._piece_bytes = np.array([len(piece) for piece in pieces])

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids. Special tokens in the text are recognized; none are added."""
        split_texts = [self._special.split(text) for text in texts]
        ordinary_ids = self._encode_ordinary(
            [part for parts in split_texts for part in parts[::2]]
        )
        return [
            b"".join(
                self._special_ids[part] if index % 2 else next(ordinary_ids)
                for index, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def _encode_ordinary(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        unique_words, word_indices, text_offsets = self._cutter.cut(texts)
        offsets = np.append(0, pc.binary_length(unique_words).to_numpy().cumsum())
        ids, offsets = self._encoder.encode(
            np.frombuffer(unique_words.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )
        encoded = pa.LargeListArray.from_arrays(offsets, ids.astype(ID_TYPE)).take(
            word_indices
        )
        ids = encoded.values.to_numpy()
        return (
            ids[start:end]
            for start, end in pairwise(
                encoded.offsets.to_numpy()[text_offsets].tolist()
            )
        )

    def offsets(self, ids: bytes) -> np.ndarray:
        """Return each token's starting byte offset, followed by the text's length in bytes."""
        if not self.lossless:
            raise ValueError("offsets need a tokenizer that keeps every byte")
        return np.append(0, self._piece_bytes[np.frombuffer(ids, ID_TYPE)].cumsum())

    def decode(self, sequences: Sequence[bytes]) -> list[bytes]:
        """Decode each packed sequence to text, including special tokens. Unknown ids are skipped."""
        ids = np.frombuffer(b"".join(sequences), ID_TYPE)
        offsets = np.cumsum([0, *map(len, sequences)]) // ID_TYPE.itemsize
        if len(unknown_indices := np.flatnonzero(ids >= self.size)):
            ids = np.delete(ids, unknown_indices)
            offsets = offsets - unknown_indices.searchsorted(offsets)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._pieces.take(ids)),
            self._separator,
        ).to_pylist()


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{option} on {token['content']}"
            for token in spec["added_tokens"]
            if token[option]
        ]
    if model["type"] != "BPE" or any(
        chr(code_point) not in model["vocab"] for code_point in CODE_POINT_TO_BYTE
    ):
        unsupported.append("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer: {', '.join(unsupported)}")


@lru_cache(maxsize=1)
def _build_tokenizer(definition: str, extra_specials: tuple[str, ...]) -> Tokenizer:
    return Tokenizer(definition, extra_specials)


def shared_tokenizer(
    spark: SparkSession, path: str, extra_specials: tuple[str, ...] = ()
) -> Callable[[], Tokenizer]:
    """Build and broadcast the tokenizer defined at ``path``, and return a getter for it.

    Python workers load only the precomputed lookup tables and release them on the first task that doesn't use them.
    """
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    tokenizer = spark.sparkContext.broadcast(
        _build_tokenizer(Path(path).read_text(encoding="utf-8"), extra_specials)
    )
    return lambda: tokenizer.value


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed) and ``n_tokens`` columns without a shuffle.

    ``with_decoded`` also adds the ``decoded`` column (see ``decode``), computed in the same Python worker.

    Null text is treated as empty and has no tokens. No truncation or padding is applied. Rows are encoded
    independently, so duplicates get identical results and empty input gives empty output. Existing columns are
    preserved unless a new column has the same name.
    """
    get_tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: list[bytes]) -> Iterator[tuple]:
        sequences = get_tokenizer().encode(texts)
        columns = [sequences, [len(ids) // ID_TYPE.itemsize for ids in sequences]]
        if with_decoded:
            columns.append(_decode_texts(get_tokenizer(), sequences))
        return zip(*columns, strict=True)

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return with_computed_columns(docs, to_utf8_bytes("text"), encode_batch, schema)


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Null ids decode to an empty string. If the tokenizer has no decoder, tokens are joined with spaces; a
    byte-level decoder restores the bytes, with invalid UTF-8 replaced by U+FFFD.
    """
    get_tokenizer = shared_tokenizer(rows.sparkSession, tokenizer_path)
    ids = F.coalesce("token_ids", F.lit(b""))
    return with_computed_columns(
        rows,
        ids,
        lambda batch: zip(_decode_texts(get_tokenizer(), batch)),
        "decoded string",
    )


def _decode_texts(tokenizer: Tokenizer, sequences: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in tokenizer.decode(sequences)]
