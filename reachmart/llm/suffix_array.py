"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), one shard of passages at a time."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PENDING = -1
_WAVE_BITS = 15
_MIN_WAVE_SIZE = 48
_MAX_COMPARISON_WIDTH = 1024
_COMPARISONS_PER_BATCH = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``symbols`` must be positive except for a final zero."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    buckets = _Buckets(symbols, is_s_type)

    lms_order = lms_index[
        buckets.induce(lms_positions[symbols[lms_positions].argsort(kind="stable")])
    ]
    lms_order = lms_order[lms_order >= 0]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks[lms_order[-1]] + 1 < len(ranks):
        lms_order = suffix_array(ranks)
    return buckets.induce(lms_positions[lms_order])


def compute_permuted_lcp(
    symbols: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array and their longest common prefix (LCP) length.

    When both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. Only the
    remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    lcp_ends = positions.copy()
    lcp_ends[irreducible] += _match_lengths(
        symbols, irreducible, predecessors[irreducible], len(symbols) - irreducible
    )
    return predecessors, np.maximum.accumulate(lcp_ends) - positions


def _classify(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes the type of its end."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            (symbols[:-1] < symbols[1:])[run_ends], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Dense-rank the leftmost S-type (LMS) substrings by ``lms_order``; equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_len = np.flatnonzero(lengths[1:] == lengths[:-1])
    differs = np.ones(len(lms_order), bool)
    differs[same_len + 1] = (
        _match_lengths(
            symbols, starts[same_len], starts[same_len + 1], lengths[same_len]
        )
        < lengths[same_len]
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = differs.cumsum() - 1
    return ranks


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, stopping early once it reaches or exceeds its limit."""
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int32)
    active_pairs, width = np.arange(len(left)), 16
    while len(active_pairs):
        windows = sliding_window_view(padded, width)
        next_active = []
        for pairs in np.array_split(
            active_pairs, 1 + len(active_pairs) * width // _COMPARISONS_PER_BATCH
        ):
            matched = lengths[pairs]
            mismatches = (
                windows[left[pairs] + matched] != windows[right[pairs] + matched]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[pairs] = matched = matched + np.where(
                all_equal, width, first_mismatch
            )
            next_active.append(pairs[all_equal & (matched < limits[pairs])])
        active_pairs = np.concatenate(next_active)
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return lengths


class _Buckets:
    """Suffix array layout: one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self.symbols = symbols
        counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self.smaller_slots = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        self.ends = counts.cumsum()[1::2]
        self.larger_before = np.roll(np.where(is_s_type, -1, symbols), 1)
        self.smaller_before = np.roll(np.where(is_s_type, symbols, -1), 1)
        self.smaller_before[0] = -1

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS suffixes: L-type scanning forwards, then S-type backwards."""
        size = len(self.symbols)
        first_symbols = self.symbols[lms_positions]
        # Position 0 has no predecessor, so it serves as a placeholder in slots that the first scan must skip.
        suffixes = np.where(self.smaller_slots, np.int32(0), np.int32(_PENDING))
        offsets = (
            self.ends - np.bincount(first_symbols, minlength=len(self.ends)).cumsum()
        )
        suffixes[offsets[first_symbols] + np.arange(len(lms_positions))] = lms_positions
        _scan(suffixes, np.append(0, self.ends[:-1]), self.larger_before)

        reversed_suffixes = np.where(self.smaller_slots, np.int32(_PENDING), suffixes)[
            ::-1
        ].copy()
        reversed_suffixes[-1] = size - 1
        _scan(reversed_suffixes, size - self.ends, self.smaller_before)
        return reversed_suffixes[::-1]


def _scan(
    suffixes: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``suffixes`` once, inserting each suffix's predecessor at its bucket's head. Negative buckets are skipped.

    All slots before the next pending one are final, so they are processed as one vectorised batch (a wave). When
    batches get small, as in a run of one symbol, slots are processed individually.
    """
    suffixes_view = memoryview(suffixes)
    heads_view = memoryview(heads)
    buckets_view = memoryview(predecessor_buckets)
    indices = np.arange(1 << _WAVE_BITS)
    cursor = size = 0
    while cursor < len(suffixes):
        batch = suffixes[cursor : cursor + min(2 * size + 1024, len(indices))]
        min_index = int(batch.argmin())
        size = min_index if batch[min_index] == _PENDING else len(batch)
        if size < _MIN_WAVE_SIZE:
            for suffix in suffixes_view[cursor : cursor + _MIN_WAVE_SIZE]:
                if (bucket := buckets_view[suffix]) >= 0:
                    suffixes_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            cursor += _MIN_WAVE_SIZE
            continue
        sort_keys = (
            predecessor_buckets.take(batch[:size]).astype(np.int64) << _WAVE_BITS
            | indices[:size]
        )
        sort_keys = sort_keys.compress(sort_keys >= 0)
        sort_keys.sort()
        buckets = sort_keys >> _WAVE_BITS
        ranks = indices[: len(sort_keys)]
        run_starts = ranks.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = heads.take(buckets) + ranks - np.maximum.accumulate(run_starts)
        suffixes[slots] = batch.take(sort_keys & (len(indices) - 1)) - 1
        heads[buckets] = slots + 1
        cursor += size
