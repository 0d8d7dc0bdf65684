"""Byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's
concatenation yields the same two tokens (Berglund and van der Merwe, 2023). So among the tokens that are suffixes
of a prefix, exactly one is compatible with the last token of the preceding text. An Aho-Corasick automaton lists
these candidates, the compatible one is stored, and backtracking from the end of the word recovers the encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import numpy as np

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)

_WORD_END = 256
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_MIN_VECTORIZED_WORDS = 32


class _MemoizedFunction:
    """Applies a function of two small integers element-wise, memoizing results in a direct-mapped cache."""

    def __init__(self, function: Callable[[int, int], int], slot_bits: int) -> None:
        self.function = function
        self.size = 1 << slot_bits
        self.shift = np.uint64(64 - slot_bits)

    @cached_property
    def entries(self) -> np.ndarray:
        """The cache table, allocated lazily to avoid broadcasting it while empty."""
        return np.full(self.size, -1, np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << _FIELD_BITS | second
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift
        ).view(np.int64)
        cached = self.entries.take(slots)
        if len(misses := np.flatnonzero(cached >> _FIELD_BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                self.function,
                (new_keys >> _FIELD_BITS).tolist(),
                (new_keys & _FIELD_MASK).tolist(),
            )
            self.entries[slots[misses]] = cached[misses] = (
                new_keys << _FIELD_BITS | np.fromiter(results, np.int64)
            )[inverse]
        return cached & _FIELD_MASK


class _SuffixAutomaton:
    """Aho-Corasick automaton that lists the tokens ending at each state, longest first."""

    def __init__(self, token_symbols: dict[int, str], size: int) -> None:
        prefixes = {
            symbols[:length]
            for symbols in token_symbols.values()
            for length in range(len(symbols) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        if max(size, len(states)) > _FIELD_MASK:
            raise ValueError("the vocabulary is too large")
        state_to_token = {
            states[symbols]: token for token, symbols in token_symbols.items()
        }
        self._next: dict[int, int] = {}
        self._fallback, longest = [0], [-1]
        for prefix, state in list(states.items())[1:]:
            parent = states[prefix[:-1]]
            symbol = ord(prefix[-1])
            self._fallback.append(
                self.advance(self._fallback[parent], symbol) if parent else 0
            )
            self._next[parent * 2 * _WORD_END + symbol] = state
            longest.append(state_to_token.get(state, longest[self._fallback[state]]))
        self.longest = np.array(longest, np.int32)
        self.shorter = np.full(size, -1, np.int32)
        self.shorter[list(state_to_token.values())] = [
            longest[self._fallback[state]] for state in state_to_token
        ]

    def advance(self, state: int, symbol: int) -> int:
        while (next_state := self._next.get(state * 2 * _WORD_END + symbol)) is None:
            state = self._fallback[state]
        return next_state


class PrefixEncoder:
    """Vectorized BPE encoder: step n finds the last token of the length-n prefix of every word in a batch."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ) -> None:
        self.marks_word_ends = bool(word_suffix)
        self._size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[int, int] = {}
        self._origin = [(-1, -1, -1)] * self._size
        token_symbols = {
            vocabulary[chr(code)]: chr(byte)
            for code, byte in CODE_POINT_TO_BYTE.items()
        }
        if word_suffix:
            token_symbols |= {
                vocabulary[chr(code) + word_suffix]: chr(byte + _WORD_END)
                for code, byte in CODE_POINT_TO_BYTE.items()
            }

        known_tokens = set(token_symbols)
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            known_tokens.add(token)
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right)
            ):
                self._rank_of_pair[left * self._size + right] = rank
                self._origin[token] = (rank, left, right)
                token_symbols[token] = token_symbols[left] + token_symbols[right]

        self._lengths = np.array(
            [len(token_symbols.get(token, "")) for token in range(self._size)], np.int32
        )
        self._automaton = _SuffixAutomaton(token_symbols, self._size)
        self._advance_all = _MemoizedFunction(self._automaton.advance, 19)
        self._compatible_all = _MemoizedFunction(self.compatible, 22)

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        origin = self._origin
        pair_ranks = self._rank_of_pair
        size = self._size
        rank_limit = 1 << 29
        while pair_ranks.get(left * size + right, rank_limit) >= rank_limit:
            left_origin = origin[left]
            right_origin = origin[right]
            if left_origin[0] > right_origin[0]:
                rank_limit, _, left = left_origin
            elif right_origin[0] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie here.
                rank_limit = right_origin[0] + 1
                right = right_origin[1]
            else:
                return True
        return False

    def encode(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token offsets for the non-empty words at ``word_offsets`` in ``data``."""
        symbols = data.astype(np.int16)
        if self.marks_word_ends:
            symbols[word_offsets[1:] - 1] += _WORD_END
        last_tokens = np.zeros(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = word_offsets[:-1], word_offsets[1:]
        is_long = ends - starts > np.sort(ends - starts)[:-_MIN_VECTORIZED_WORDS].max(
            initial=0
        )
        self._settle_abreast(
            symbols, starts[~is_long], ends[~is_long], last_tokens, is_token_end
        )
        for word in map(slice, starts[is_long], ends[is_long]):
            self._settle_alone(symbols[word], last_tokens[word], is_token_end[word])
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], token_ends.searchsorted(word_offsets)

    def _settle_abreast(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        pos = starts
        limits = ends
        states = np.zeros(len(starts), np.int64)
        length = 1
        while len(pos):
            states = self._advance_all(states, symbols.take(pos))
            pending_pos = pos
            tokens = self._automaton.longest.take(states)
            last_tokens[pending_pos] = tokens
            to_check = np.flatnonzero(self._lengths.take(tokens) < length)
            pending_pos = pending_pos.take(to_check)
            tokens = tokens.take(to_check)
            while len(pending_pos):
                prev_tokens = last_tokens.take(pending_pos - self._lengths.take(tokens))
                incompatible = np.flatnonzero(
                    self._compatible_all(prev_tokens, tokens) == 0
                )
                pending_pos = pending_pos.take(incompatible)
                tokens = self._automaton.shorter.take(tokens.take(incompatible))
                last_tokens[pending_pos] = tokens
            active = np.flatnonzero(pos + 1 < limits)
            pos = pos.take(active) + 1
            limits = limits.take(active)
            states = states.take(active)
            length = length + 1

        pos, limits = ends - 1, starts
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._lengths.take(last_tokens.take(pos))
            in_bounds = np.flatnonzero(pos >= limits)
            pos = pos.take(in_bounds)
            limits = limits.take(in_bounds)

    def _settle_alone(
        self, symbols: np.ndarray, last_tokens: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Encode one word with a scalar loop. Used for the few longest words, where vectorizing isn't worthwhile."""
        tables = (
            last_tokens,
            self._lengths,
            self._automaton.longest,
            self._automaton.shorter,
        )
        last, lengths, longest, shorter = map(memoryview, tables)
        is_compatible = lru_cache(1 << 16)(self.compatible)
        state = 0
        for pos, symbol in enumerate(memoryview(symbols)):
            state = self._automaton.advance(state, symbol)
            token = longest[state]
            while lengths[token] <= pos and not is_compatible(
                last[pos - lengths[token]], token
            ):
                token = shorter[token]
            last[pos] = token
        pos = len(symbols) - 1
        while pos >= 0:
            is_token_end[pos] = True
            pos -= lengths[last[pos]]
