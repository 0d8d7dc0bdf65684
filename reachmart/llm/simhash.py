"""Near-duplicate detection using SimHash and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits form a ring of segments. If two fingerprints differ in at most d bits, there is a starting segment from
which every chain of consecutive segments stays within its proportional share of d. The first segments of a chain
form the shuffle key; the later ones prune candidates before the full Hamming distance check.

Fingerprints are deduplicated first, skewed buckets are split into tiles, and each task emits only a spanning
forest of the edges it finds, so no group of documents is ever expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachmart.llm.frames import (
    Batches,
    with_computed_columns,
    map_batches,
    row_key,
    find_run_starts,
    stored,
    unique_column_name,
    to_utf8_bytes,
)
from reachmart.operators.graphs import connected_components
from reachmart.operators.joins import lookup
from reachmart.operators.picking import top_n_per_group

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        size = min(_SHINGLES_PER_BATCH, num_shingles - start)
        shingles = map(
            b" ".join,
            zip(
                *[words[i : i + size] for i in range(start, start + width)], strict=True
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8", size
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(size, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``max_distance + 1`` fingerprint segments, so that a viable chain starts with an exact match."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(f"max_distance must lie in 0..{FINGERPRINT_BITS - 1}")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if (bit * self.segments // FINGERPRINT_BITS - start) % self.segments
            < length
        )

    def probes(self, key_bits: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that fingerprints with a viable chain match under a mask for its start.

        Masks are extended along the chain until they have ``key_bits`` bits. The chain's unmasked bits are split
        into ``budget + 1`` parts, so at least one part must match exactly.
        """
        probes = [(start, self.chain(start, 1)) for start in range(self.segments)]
        for length in range(2, self.segments + 1):
            if min(mask.bit_count() for _, mask in probes) >= key_bits:
                break
            num_parts, extended = self.budget(length) + 1, []
            for start, mask in probes:
                unmasked = self.chain(start, length) & ~mask
                unmasked_bits = [
                    1 << bit for bit in range(FINGERPRINT_BITS) if unmasked >> bit & 1
                ]
                extended += [
                    (start, mask | sum(unmasked_bits[part::num_parts]))
                    for part in range(num_parts)
                ]
            probes = extended
        return probes

    def close_pairs(
        self, start: int, tiles: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-tile row index pairs that have a viable chain from ``start`` and are within ``max_distance``.

        ``tiles`` must be sorted.
        """
        chains = [
            (np.uint64(self.chain(start, length)), self.budget(length))
            for length in range(2, self.segments)
        ]
        remaining_in_tile = (
            tiles.searchsorted(tiles, "right") - np.arange(len(tiles)) - 1
        )
        rows = np.arange(len(tiles))
        for offset in range(1, remaining_in_tile.max(initial=0) + 1):
            rows = rows[remaining_in_tile[rows] >= offset]
            left = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            for mask, budget in chains:
                viable = np.flatnonzero(np.bitwise_count(diff_bits & mask) <= budget)
                left, diff_bits = left[viable], diff_bits[viable]
            left = left[np.bitwise_count(diff_bits) <= self.max_distance]
            yield left, left + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest, with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_forest(ring: SegmentRing, entries: np.ndarray) -> pa.RecordBatch:
    tiles, starts, fingerprints = entries
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for start in np.unique(starts).tolist():
        rows = np.flatnonzero(starts == start)
        for left, right in ring.close_pairs(
            start, tiles[rows], fingerprints[rows].view(np.uint64)
        ):
            _union_sets(roots, node_indices[rows[left]], node_indices[rows[right]])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted (tile, start, fingerprint) rows so that no tile is split across batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_BATCH:
            complete_tiles, buffer = np.hsplit(buffer, [find_run_starts(buffer[0])[-1]])
            yield complete_tiles
    yield buffer


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, giving the same components as all close pairs.

    Key length grows with the number of fingerprints, so a typical bucket stays within ``block_rows``. Skewed buckets
    are split into blocks of about that size, with one tile per pair of blocks. Neither changes the components.
    """
    ring = SegmentRing(max_distance)
    keys = [
        F.struct(
            F.xxhash64(
                F.lit(probe_id),
                F.col("fingerprint").bitwiseAND(
                    mask - (mask >> 63 << FINGERPRINT_BITS)
                ),
            ).alias("bucket"),
            F.lit(start).alias("start"),
        )
        for probe_id, (start, mask) in enumerate(
            ring.probes((fingerprints.count() // block_rows).bit_length())
        )
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries = lookup(
        entries,
        stored(block_counts.filter(F.col("blocks") > 2), "crowded-buckets"),
        ["bucket"],
        "left",
    )

    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    tile_ids = F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            "bucket", F.least(block, other), F.greatest(block, other)
        ),
    )
    tiles = entries.select(
        F.explode(F.coalesce(tile_ids, F.array("bucket"))).alias("tile"),
        "start",
        "fingerprint",
    )

    def build_forests(batches: Batches) -> Batches:
        return (
            _spanning_forest(ring, complete_tiles)
            for complete_tiles in _rebatch_by_tile(batches)
        )

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        build_forests,
        "a long, b long",
    ).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: list[bytes]) -> list[tuple]:
        return [(fingerprint(text, shingle_words),) for text in texts]

    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    return stored(
        with_computed_columns(
            keyed, to_utf8_bytes("text"), fingerprint_batch, "fingerprint long"
        ).drop("text"),
        "fingerprints",
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component`` and each component's lowest-id row (``leader``)."""
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    ).alias("leader")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(representative), "distinct-fingerprints"
    )
    components = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance, block_rows)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    return members.drop("leader"), members.groupBy("component").agg(
        F.min("leader").alias("leader")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle;
    null or blank text has fingerprint zero and is matched like any other. Fingerprints within ``max_distance`` bits
    are connected. ``component_id`` is the lowest id in the connected component, and is null only if all its ids are.
    Duplicate rows are preserved, and a shared id alone does not connect rows. Other columns are ignored, and empty
    input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members, representatives = _find_representatives(
        fingerprints, max_distance, block_rows
    )
    component_ids = lookup(
        members,
        representatives.select(
            "component", F.col("leader.doc_id").alias("component_id")
        ),
        ["component"],
    )
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return lookup(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a hash of the row's content.
    """
    _, representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance, block_rows
    )
    key_col, tiebreak_col, rank_col = (
        unique_column_name(docs, name) for name in ("_key", "_tie", "_place")
    )
    metadata_json = F.to_json(
        F.struct(F.col("text").isNull(), docs.colRegex("`(?!text$).*`"))
    )
    deduplicated = top_n_per_group(
        docs.withColumns(
            {
                key_col: row_key("doc_id", "text"),
                tiebreak_col: F.xxhash64(metadata_json),
            }
        ),
        [key_col],
        [tiebreak_col],
        1,
        rank_col,
    )
    return deduplicated.join(
        representatives.select(F.col("leader.key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, tiebreak_col, rank_col)
