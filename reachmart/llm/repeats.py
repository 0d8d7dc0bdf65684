"""Exact substring deduplication with sharded suffix arrays: removes every passage that occurs more than once.

A suffix array finds repeats only within its shard, so data is sharded by content. Each window of the text has an
*anchor*, the hash of a substring chosen from the window's own bytes, and windows with the same anchor go to the same
shard. If an anchor occurs once, its windows are unique. Hashes are used only for routing; repeats are confirmed by
comparing bytes.

An anchor is routed by one of the source blocks that contain it, so a duplicated passage stays together. Windows with
a hot (``crowded``) anchor are deduplicated and recursively re-anchored on a longer substring, up to the full window,
at which point only identical copies can share a hot anchor.

Texts and anchors are streamed through shuffle hash joins to avoid sorting them. Each build side has one row per join
key, so a hot key cannot skew the size of a partition's hash table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm import frames
from reachmart.llm.frames import Batches, batch_by_weight, find_run_starts, stored
from reachmart.llm.suffix_array import compute_permuted_lcp, suffix_array
from reachmart.operators.joins import lookup

_WORD_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOWS_PER_BATCH = 1 << 15
_PLACE_BYTES = 4096
_PERIODIC_RUN = 1024
_STRIDE_DIVISOR = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_bytes`` is the minimum repeat length. The other settings limit task memory and never affect results."""

    min_bytes: int = 200
    shard_bytes: int = 1 << 20
    crowd: int = 256

    def __post_init__(self) -> None:
        if not _WORD_BYTES <= self.min_bytes <= _WINDOWS_PER_BATCH:
            raise ValueError(
                f"min_bytes must lie in {_WORD_BYTES}..{_WINDOWS_PER_BATCH}"
            )


def remove_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``removed_spans``, the byte ranges covered by repeated windows, and ``kept``, the text without them.

    A window is ``min_bytes`` consecutive UTF-8 bytes of one text. It is repeated if it also occurs at another
    position in any row, including overlapping positions, and all its occurrences are removed. Spans are maximal byte
    ranges with exclusive ends. ``kept`` is binary because a span may end inside a character.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    Texts are never truncated. Existing columns are preserved unless their names collide with the new ones. Empty
    input returns no rows.
    """
    join_key = frames.unique_column_name(docs_df, "_key")
    keyed_df = docs_df.drop("removed_spans").withColumn(
        join_key, frames.row_key("doc_id", "text")
    )
    texts_df = keyed_df.select(
        F.col(join_key).alias("key"),
        frames.to_utf8_bytes("text").alias("data"),
        F.lit(1).alias("copies"),
    )
    spans_df = _find_repeated_spans(
        texts_df, config, stride=max(1, (config.min_bytes - _WORD_BYTES + 2) // 2)
    )
    joined_df = keyed_df.join(
        spans_df.toDF(join_key, "removed_spans").hint("shuffle_hash"), join_key, "left"
    ).drop(join_key)
    joined_df = joined_df.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    text_bytes = frames.to_utf8_bytes("text")
    has_no_repeats = F.size("removed_spans") == 0
    removal_input = F.struct(
        F.when(has_no_repeats, b"").otherwise(text_bytes).alias("data"),
        "removed_spans.start",
        "removed_spans.end",
    )
    deduped_df = frames.with_computed_columns(
        joined_df,
        removal_input,
        lambda rows: [(_remove_spans(*row.values()),) for row in rows],
        "kept binary",
    )
    return deduped_df.withColumn(
        "kept", F.when(has_no_repeats, text_bytes).otherwise(F.col("kept"))
    )


def _remove_spans(data: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(
        data[gap_start:gap_end]
        for gap_start, gap_end in zip([0, *ends], [*starts, len(data)], strict=True)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per ``key``. Spans cover distinct windows, so they are never nested."""
    grouped_df = spans_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    starts = F.expr(
        "filter(spans, (span, at) -> at = 0 OR span.start > spans[at - 1].end).start"
    )
    ends = F.expr(
        "filter(spans, (span, at) -> at = size(spans) - 1 OR spans[at + 1].start > span.end).end"
    )
    return grouped_df.select(
        "key", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _find_repeated_spans(
    texts_df: DataFrame, config: RepeatSearchConfig, stride: int
) -> DataFrame:
    """Find the maximal ``spans`` of repeated windows per ``key``, given rows of (``key``, ``data``, ``copies``)."""
    passages_df = stored(
        _extract_passages(
            texts_df, _route_candidate_runs(texts_df, config, stride), config.min_bytes
        ),
        "passages",
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
        return df.groupBy("route", F.col("passage").alias("key"), "data").agg(copies)

    if stride == 1 or passages_df.filter("crowded").isEmpty():
        spans_df = _search_shards(deduplicate(passages_df), config)
    else:
        variants_df = stored(
            deduplicate(passages_df.filter("crowded")).drop("route"), "variants"
        )
        variant_spans_df = _find_repeated_spans(
            variants_df, config, stride=max(1, stride // _STRIDE_DIVISOR)
        )
        spans_df = _search_shards(
            deduplicate(passages_df.filter("NOT crowded")), config
        )
        spans_df = spans_df.unionByName(
            variant_spans_df.select("key", F.inline("spans"))
        )
    joined_df = lookup(
        passages_df.select("key", "offset", "passage"),
        spans_df.withColumnRenamed("key", "passage"),
        ["passage"],
    )
    absolute_bounds = [
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return stored(_merge_spans(joined_df.select("key", *absolute_bounds)), "repeats")


def _route_candidate_runs(
    texts_df: DataFrame, config: RepeatSearchConfig, stride: int
) -> DataFrame:
    """Return the sorted ``runs`` of windows with a non-unique anchor per ``key``, each with its shard routing key."""
    window_size = config.min_bytes

    def compute_anchors(batches: Batches) -> Batches:
        chunks = (
            (
                key,
                data[offset : offset + _WINDOWS_PER_BATCH + window_size - 1],
                offset,
                copies,
            )
            for key, data, copies in frames.iter_records(batches)
            for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
        )
        for chunk_batch in batch_by_weight(
            chunks, lambda chunk: len(chunk[1]), _WINDOWS_PER_BATCH
        ):
            yield _find_anchor_runs(chunk_batch, window_size, stride)

    schema = "key binary, first int, last int, anchor long, uses int"
    runs_df = stored(frames.map_batches(texts_df, compute_anchors, schema), "anchors")
    block_hash = F.xxhash64("key", F.floor(F.col("first") / _PLACE_BYTES))
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), F.min(block_hash).alias("place"))
        .filter("uses > 1")
    )
    is_hot = F.col("uses") > config.crowd
    route = F.when(is_hot, F.col("anchor")).otherwise(F.col("place"))
    routes_df = stored(
        shared_anchors_df.select(
            "anchor", route.alias("route"), is_hot.alias("crowded")
        ),
        "routes",
    )
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("first", "last", "route", "crowded"))
    )
    routed_df = lookup(runs_df, routes_df.hint("shuffle_hash"), ["anchor"])
    return stored(routed_df.groupBy("key").agg(sorted_runs.alias("runs")), "runs")


@cache
def _powers(base: int) -> np.ndarray:
    return np.full(3 * _WINDOWS_PER_BATCH, base, np.uint64).cumprod()


def _find_minimizer_positions(data: bytes, window_size: int) -> np.ndarray:
    """Return the position of the 8-byte word with the smallest hash in each window, taking the leftmost on ties."""
    word_hashes = np.ndarray(
        len(data) - _WORD_BYTES + 1, "<u8", data, strides=1
    ) * np.uint64(_HASH_MULTIPLIER)
    minima = word_hashes & ~_POSITION_MASK | np.arange(
        len(word_hashes), dtype=np.uint64
    )
    width = 1
    words_per_window = window_size - _WORD_BYTES + 1
    while width < words_per_window:
        step = min(width, words_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).astype(np.int32)


def _find_anchor_runs(
    chunks: list[tuple], window_size: int, stride: int
) -> pa.RecordBatch:
    """Find runs of consecutive windows sharing an anchor, using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

    The anchor substring starts within the first ``stride`` bytes of its window and is ``stride - 1`` bytes shorter.
    """
    keys, texts, offsets, copies = zip(*chunks, strict=True)
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    chunk_starts = sizes.cumsum() - sizes
    minimizer_pos = _find_minimizer_positions(data, window_size)
    anchor_pos = (
        minimizer_pos
        - (minimizer_pos - np.arange(len(minimizer_pos), dtype=np.int32))
        // stride
        * stride
    )
    for chunk_start in chunk_starts[1:]:
        anchor_pos[chunk_start - window_size + 1 : chunk_start] = -1

    first = find_run_starts(anchor_pos)
    last = np.append(first[1:], len(anchor_pos)) - 1
    within_chunk = anchor_pos[first] >= 0
    first = first[within_chunk]
    last = last[within_chunk]
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * _powers(_HASH_MULTIPLIER)[: len(data)],
        out=prefix_sums[1:],
    )
    anchor_starts = anchor_pos[first]
    anchors = (
        prefix_sums[anchor_starts + window_size - stride + 1]
        - prefix_sums[anchor_starts]
    ) * _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))[anchor_starts]

    chunk_indices = chunk_starts.searchsorted(first, "right") - 1
    shift = (np.array(offsets) - chunk_starts)[chunk_indices]
    first, last = first + shift, last + shift
    group_starts = find_run_starts(chunk_indices, anchors, first // _PERIODIC_RUN)
    counts = np.diff(group_starts, append=len(first))
    return pa.record_batch(
        {
            "key": pa.array(keys, pa.binary()).take(chunk_indices[group_starts]),
            "first": first[group_starts].astype(np.int32),
            "last": last[group_starts + counts - 1].astype(np.int32),
            "anchor": anchors[group_starts].view(np.int64),
            "uses": (counts * np.array(copies)[chunk_indices[group_starts]]).astype(
                np.int32
            ),
        }
    )


def _extract_passages(
    texts_df: DataFrame, routed_df: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes of routed runs, merging adjacent non-hot runs that share a route.

    Each routed window belongs to exactly one passage.
    """

    def slice_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data, copies, *runs in rows:
            passages: list[list] = []
            for first, last, route, is_hot in zip(*runs, strict=True):
                if (
                    passages
                    and not is_hot
                    and passages[-1][1:] == [first - 1, route, is_hot]
                ):
                    passages[-1][1] = last
                else:
                    passages.append([first, last, route, is_hot])
            for first, last, route, is_hot in passages:
                yield key, first, copies, route, is_hot, data[
                    first : last + window_size
                ]

    run_columns = ("runs.first", "runs.last", "runs.route", "runs.crowded")
    joined_df = texts_df.join(routed_df.hint("shuffle_hash"), "key").select(
        "key", "data", "copies", *run_columns
    )
    schema = (
        "key binary, offset int, copies int, route long, crowded boolean, data binary"
    )
    return frames.map_records(joined_df, slice_passages, schema).withColumn(
        "passage", frames.row_key("route", "data")
    )


def _search_shards(passages_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Batch passages into shards of about ``shard_bytes`` without splitting routes, and find the repeats in each."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        route_groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for shard in batch_by_weight(
            route_groups,
            lambda group: sum(len(row[2]) for row in group),
            config.shard_bytes,
        ):
            _, keys, texts, copies = zip(*chain.from_iterable(shard), strict=True)
            for text_index, start, end in find_shard_repeats(
                texts, copies, config.min_bytes
            ):
                yield keys[text_index], start, end

    num_partitions = int(
        passages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = passages_df.repartition(
        num_partitions, "route"
    ).sortWithinPartitions("route")
    return frames.map_records(
        partitioned_df, search_partition, "key binary, start int, end int"
    )


def find_shard_repeats(
    texts: tuple[bytes, ...], copies: tuple[int, ...], window_size: int
) -> list[list[int]]:
    """Return [text index, start, end] for each run of repeated windows. ``copies`` counts each text's occurrences."""
    sizes = np.array([len(text) + 1 for text in texts])
    text_ends = sizes.cumsum()
    symbols = np.frombuffer(b"\0".join([*texts, b"\0"]), np.uint8).astype(np.int16) + 2
    symbols[text_ends - 1], symbols[-1] = 1, 0

    prev_suffix, lcp = compute_permuted_lcp(symbols, suffix_array(symbols))
    is_repeated = lcp >= window_size
    is_repeated[prev_suffix[is_repeated]] = True
    is_repeated[:-1] |= np.repeat(np.array(copies) > 1, sizes)
    for end in text_ends:
        is_repeated[max(0, end - window_size) : end] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    text_indices = text_ends.searchsorted(run_starts, "right")
    text_starts = (text_ends - sizes)[text_indices]
    return np.column_stack(
        [
            text_indices,
            run_starts - text_starts,
            run_ends - 1 + window_size - text_starts,
        ]
    ).tolist()
