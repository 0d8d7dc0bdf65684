"""Pack token ids into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and no tokens are dropped. The chunks are hash-partitioned into
shards of a few million tokens, which mixes the corpus and bounds task memory. Within a shard, chunks are placed
longest first into the fullest sequence that fits them, found using a segment tree over remaining capacities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.bpe import BATCH_BYTES, ID_TYPE, shared_tokenizer
from reachmart.llm.frames import batch_by_weight, map_records, to_utf8_bytes

SEQUENCE_SCHEMA = (
    "shard long, sequence long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class PackingConfig:
    """``end_token`` terminates every document and pads sequences. A shard holds about ``shard_bytes`` of text."""

    sequence_length: int = 2048
    end_token: str = "<|endoftext|>"
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.shard_bytes < 1:
            raise ValueError("sequence_length and shard_bytes must be positive")


class CapacityTree:
    """A segment tree indexing open sequences by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_idx: int, remaining: int) -> None:
        self._sequences.setdefault(remaining, []).append(sequence_idx)
        self._mark(remaining, remaining)

    def take_best(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its index and remaining capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        sequence_idx = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._mark(remaining, 0)
        return sequence_idx, remaining

    def _mark(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the chunk indices packed into each sequence. Sizes must be in 1..capacity; ties keep their input order."""
    tree, sequences = CapacityTree(capacity), []
    for chunk_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence_idx, remaining = tree.take_best(sizes[chunk_idx]) or (
            len(sequences),
            capacity,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(chunk_idx)
        if remaining > sizes[chunk_idx]:
            tree.add(sequence_idx, remaining - sizes[chunk_idx])
    return sequences


def _get_unsigned_dtype(num_values: int) -> np.dtype:
    return np.dtype("<u2" if num_values <= 1 << 16 else "<u4")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into one row per training sequence, keyed by ``shard`` and ``sequence``.

    ``input_ids`` and ``position_ids`` each hold ``sequence_length`` little-endian integers, 16-bit where that
    suffices and otherwise 32-bit. Positions reset at every segment, and at the padding after ``n_tokens``.
    ``cu_seqlens`` holds the cumulative segment lengths from 0. ``doc_ids`` and ``doc_offsets`` give each segment's
    document and starting token, so every document can be reconstructed. The output is deterministic for the same rows.

    A null or empty text becomes a single end token. Rows are not deduplicated, and ids may be null or non-unique.
    Other columns are ignored; empty input gives empty output.
    """
    get_tokenizer = shared_tokenizer(
        docs.sparkSession, tokenizer_path, (config.end_token,)
    )
    sequence_length = config.sequence_length

    def get_token_format() -> tuple[np.dtype, bytes]:
        id_type = _get_unsigned_dtype(get_tokenizer().size)
        return (
            id_type,
            np.array(get_tokenizer().specials[config.end_token], id_type).tobytes(),
        )

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_weight(rows, lambda row: len(row[1]) + 64, BATCH_BYTES):
            (doc_ids, texts), (id_type, eos_bytes) = (
                zip(*batch, strict=True),
                get_token_format(),
            )
            for doc_id, encoded in zip(
                doc_ids, get_tokenizer().encode(texts), strict=True
            ):
                ids = (
                    np.frombuffer(encoded, ID_TYPE).astype(id_type).tobytes()
                    + eos_bytes
                )
                for start in range(0, len(ids), sequence_length * len(eos_bytes)):
                    yield doc_id, start // len(eos_bytes), ids[
                        start : start + sequence_length * len(eos_bytes)
                    ]

    def pack_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, chunks in groupby(rows, itemgetter(0)):
            # Only rows with duplicate id and text can skew a shard; an oversized shard is packed in several batches.
            batches = batch_by_weight(
                chunks, lambda chunk: len(chunk[3]) + 64, 8 * config.shard_bytes
            )
            sequences = (
                sequence
                for batch in batches
                for sequence in _build_sequences(
                    batch, sequence_length, padding=get_token_format()[1]
                )
            )
            yield from (
                (shard, sequence_idx, *sequence)
                for sequence_idx, sequence in enumerate(sequences)
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    num_shards = (
        1
        + (texts_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0)
        // config.shard_bytes
    )
    chunks_df = map_records(
        texts_df, tokenize_and_chunk, "doc_id long, offset long, ids binary"
    )
    sharded_df = chunks_df.select(
        F.pmod(F.xxhash64("doc_id", "offset", "ids"), F.lit(num_shards)).alias("shard"),
        "*",
    )
    return map_records(
        sharded_df.repartition("shard").sortWithinPartitions(*sharded_df.columns),
        pack_shards,
        SEQUENCE_SCHEMA,
    )


def _build_sequences(
    chunks: list[tuple], sequence_length: int, padding: bytes
) -> Iterator[tuple]:
    sizes = [len(chunk[3]) // len(padding) for chunk in chunks]
    positions = np.arange(sequence_length, dtype=_get_unsigned_dtype(sequence_length))
    for chunk_indices in best_fit_decreasing(sizes, sequence_length):
        _, doc_ids, offsets, ids = zip(
            *[chunks[idx] for idx in chunk_indices], strict=True
        )
        segment_lengths = [sizes[idx] for idx in chunk_indices]
        pad_length = sequence_length - sum(segment_lengths)
        position_ids = b"".join(
            positions[:size] for size in [*segment_lengths, pad_length]
        )
        cu_seqlens = list(accumulate(segment_lengths, initial=0))
        yield sequence_length - pad_length, b"".join(
            ids
        ) + padding * pad_length, position_ids, cu_seqlens, doc_ids, offsets


def write_packed(packed_df: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet to a new directory and read them back. No shard spans multiple files."""
    packed_df.write.option("compression", "zstd").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)
    return packed_df.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(column: pa.ChunkedArray, sequence_length: int) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a matrix with one row per sequence, for a training data loader."""
    rows = column.to_pylist()
    itemsize = len(rows[0]) // sequence_length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(
        len(rows), sequence_length
    )
