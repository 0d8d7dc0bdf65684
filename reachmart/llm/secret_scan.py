"""Detect and redact credentials, using regexes for known formats and randomness tests for unknown ones.

Every long token that mixes character classes is a candidate. Its encoding is inferred, and three tests check whether
it could be uniformly random in that alphabet: chi-squared uniformity, a runs test around the alphabet's midpoint, and
serial correlation. Their combined p-value is roughly uniform for keys and close to zero for names and paths.

A key may be embedded in a URL or path, so each long base64, base64url and alphanumeric substring of a token is also
tested. A key may itself contain separators, so its span can include adjacent words.

The tests have little power on short tokens, so the p-value threshold is fitted per stratum (encoding and length band)
from the distinct candidates in the corpus. High p-values give an estimate of the number of truly random tokens
(Storey, 2002), and the lowest threshold that keeps the estimated false discovery rate within the limit is chosen.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from hashlib import blake2b
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.frames import (
    with_computed_columns,
    map_records,
    unique_column_name,
    to_utf8_bytes,
)

Stratum = tuple[str, int]

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

# Ordered by alphabet size; a token's encoding is the first that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": ascii_letters + digits + "+/",
    "base64url": ascii_letters + digits + "-_",
}

# Minimum token length of each band -> lowest p-value threshold allowed for that band.
LENGTH_BANDS = {20: 0.005, 28: 0.002, 40: 0.001, 64: 0.0005, 128: 0.0001}
P_VALUE_THRESHOLDS = (
    0.0001,
    0.0002,
    0.0005,
    0.001,
    0.002,
    0.005,
    0.01,
    0.02,
    0.05,
    0.1,
    0.2,
    0.3,
    0.5,
)

_TOKEN, _BASE64, _BASE64URL, _ALPHANUMERIC = (
    re.compile(
        rf"(?<![A-Za-z0-9{symbols}])([A-Za-z0-9{symbols}]{{{min(LENGTH_BANDS)},}})={{0,2}}"
    )
    for symbols in ("+/_-", "+/", "_-", "")
)
_MIXED_CLASSES_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]{2}")
_MIN_EXPECTED_COUNT = 2.0

# Every assignment starts with one of these keywords, and every other secret is in a long run of token characters.
_ASSIGNMENT_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_IS_TOKEN_BYTE = bytes(
    chr(byte) in ascii_letters + digits + "+/_-" for byte in range(256)
)
_LONG_RUN = b"\1" * min(LENGTH_BANDS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _has_long_token(data: bytes) -> bool:
    return _LONG_RUN in data.translate(_IS_TOKEN_BYTE)


def may_hold_secret(data: bytes) -> bool:
    """Return False only if ``find_spans`` would find nothing. This substring prefilter is much faster than regexes."""
    lowered = data.lower() if b":" in data or b"=" in data else b""
    return any(
        keyword in lowered for keyword in _ASSIGNMENT_KEYWORDS
    ) or _has_long_token(data)


def infer_encoding(token: str) -> str | None:
    token_chars = set(token)
    return next(
        (
            name
            for name, alphabet in ENCODINGS.items()
            if token_chars.issubset(alphabet)
        ),
        None,
    )


def _chi_squared_tail(statistic: float, dof: int) -> float:
    half = statistic / 2
    if half <= 0:
        return 1.0
    shapes = [k / 2 for k in range(dof % 2, dof, 2)]
    terms = (
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )
    return min(1.0, sum(terms) + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def _classify_character(character: str) -> str:
    if character.isalpha():
        return ("A" if character.isupper() else "a") + (
            "common" if character.lower() in "etaoinshr" else "rare"
        )
    return "other"


def uniformity(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value of the symbol counts, binned by case and letter frequency for short tokens."""
    to_bin = (
        str
        if len(token) >= _MIN_EXPECTED_COUNT * len(alphabet)
        else _classify_character
    )
    observed = Counter(map(to_bin, token))
    expected = {
        name: len(token) * size / len(alphabet)
        for name, size in Counter(map(to_bin, alphabet)).items()
    }
    statistic = sum(
        (observed[name] - count) ** 2 / count for name, count in expected.items()
    )
    return _chi_squared_tail(statistic, len(expected) - 1)


def runs(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of a runs test on the lower and upper halves of the alphabet."""
    in_upper_half = [
        2 * alphabet.index(character) >= len(alphabet) for character in token
    ]
    num_pairs = len(token) - 1
    transitions = sum(left != right for left, right in pairwise(in_upper_half))
    return math.erfc(abs(2 * transitions - num_pairs) / math.sqrt(2 * num_pairs))


def serial_correlation(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of the circular lag-1 autocorrelation of the symbol values."""
    values = [alphabet.index(character) for character in token]
    n = len(token)
    squared_sum = sum(values) ** 2
    denominator = n * sum(value * value for value in values) - squared_sum
    if not denominator:
        return 0.0
    correlation = (
        n * sum(left * right for left, right in pairwise([*values, values[0]]))
        - squared_sum
    ) / denominator
    std_dev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return math.erfc(abs(correlation + 1 / (n - 1)) / std_dev / math.sqrt(2))


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the three tests' p-values using Fisher's method with Brown's correction.

    The runs and serial correlation tests are correlated, so the statistic is distributed approximately as 1.5 times
    chi-squared with four degrees of freedom, instead of six.
    """
    p_values = [
        max(test(token, alphabet), 1e-300)
        for test in (uniformity, runs, serial_correlation)
    ]
    return _chi_squared_tail(-2 * sum(map(math.log, p_values)) / 1.5, 4)


def _iter_tokens(text: str, disjoint: bool) -> Iterator[re.Match]:
    """Yield long single-alphabet substrings. With ``disjoint``, a run is split only if it fits no alphabet."""
    for run in _TOKEN.finditer(text):
        if disjoint and infer_encoding(run[1]):
            yield run
        else:
            patterns = (
                [_ALPHANUMERIC] if disjoint else [_BASE64, _BASE64URL, _ALPHANUMERIC]
            )
            matches = (
                match
                for pattern in patterns
                for match in pattern.finditer(text, *run.span())
            )
            yield from {match.span(): match for match in matches}.values()


def find_candidates(
    text: str, disjoint: bool = False
) -> Iterator[tuple[Span, Stratum, float]]:
    """Yield (span, (encoding, length band), p-value) for each candidate. Spans may overlap unless ``disjoint``."""
    for match in _iter_tokens(text, disjoint):
        token = match[1]
        if _MIXED_CLASSES_PATTERN.search(token):
            encoding = infer_encoding(token)
            band = max(min_len for min_len in LENGTH_BANDS if min_len <= len(token))
            yield Span(RANDOM_KIND, *match.span()), (
                encoding,
                band,
            ), randomness_p_value(token, ENCODINGS[encoding])


def find_min_threshold(
    counts: Mapping[float, int], floor: float, false_discovery_rate: float
) -> float:
    """Return the lowest threshold at or above ``floor`` that satisfies the false discovery rate.

    ``counts`` holds candidate counts keyed by the highest threshold they pass. The estimated number of random tokens
    includes a margin of two standard errors, since a false negative costs more than a false positive.
    A stratum with n random tokens may therefore exceed the rate by about 2 / √n.
    """

    def count_passing(threshold: float) -> int:
        return sum(
            count for bin_start, count in counts.items() if bin_start >= threshold
        )

    tail_count = count_passing(P_VALUE_THRESHOLDS[-1])
    num_random = (
        tail_count + 2 * math.sqrt((tail_count + 1) * P_VALUE_THRESHOLDS[-1]) + 1
    ) / (1 - P_VALUE_THRESHOLDS[-1])
    allowed = (
        threshold
        for threshold in P_VALUE_THRESHOLDS
        if num_random * (1 - threshold)
        >= (1 - false_discovery_rate) * count_passing(threshold)
    )
    return next(threshold for threshold in allowed if threshold >= floor)


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[Stratum, float]:
    """Fit a p-value threshold per stratum. Only a histogram of at most 520 bins is collected to the driver.

    Tokens are deduplicated because duplicates share one p-value and would look like a spike of false discoveries. So
    would overlapping substrings that contain a key plus adjacent words, which is why only disjoint tokens are counted.
    """
    if not 0 <= false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie in [0, 1)")

    def bin_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text in (
            data.decode(errors="replace") for (data,) in rows if _has_long_token(data)
        ):
            for span, stratum, p in find_candidates(text, disjoint=True):
                if p >= P_VALUE_THRESHOLDS[0]:
                    token = text[span.start : span.end].rstrip("=")
                    yield *stratum, blake2b(
                        token.encode(), digest_size=16
                    ).digest(), P_VALUE_THRESHOLDS[
                        bisect_right(P_VALUE_THRESHOLDS, p) - 1
                    ]

    tokens = map_records(
        docs.select(to_utf8_bytes("text")),
        bin_candidates,
        "encoding string, band int, digest binary, passed double",
    )
    histograms: dict[Stratum, dict[float, int]] = defaultdict(dict)
    for encoding, band, bin_start, count in (
        tokens.distinct().groupBy("encoding", "band", "passed").count().collect()
    ):
        histograms[encoding, band][bin_start] = count
    return {
        key: find_min_threshold(counts, LENGTH_BANDS[key[1]], false_discovery_rate)
        for key, counts in histograms.items()
    }


def _find_random_spans(text: str, thresholds: Mapping[Stratum, float]) -> list[Span]:
    """Return the candidate spans that pass their threshold, merging overlaps so that each key gives one span."""
    accepted = (
        span
        for span, stratum, p in find_candidates(text)
        if p >= thresholds.get(stratum, LENGTH_BANDS[stratum[1]])
    )
    spans: list[Span] = []
    for span in sorted(accepted):
        if spans and span.start < spans[-1].end:
            spans[-1] = spans[-1]._replace(end=max(spans[-1].end, span.end))
        else:
            spans.append(span)
    return spans


def find_spans(
    text: str, thresholds: Mapping[Stratum, float], whole_matches: bool = False
) -> list[Span]:
    """Return regex matches plus random tokens not covered by any single match, sorted by start, then KINDS order."""
    spans = [
        Span(kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_len) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_len
    ]
    spans += _find_random_spans(text, thresholds)
    result, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind != RANDOM_KIND or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return result


def _find_spans_in_bytes(
    data: bytes, thresholds: Mapping[Stratum, float], whole_matches: bool = False
) -> list[Span]:
    return (
        find_spans(data.decode(errors="replace"), thresholds, whole_matches)
        if may_hold_secret(data)
        else []
    )


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with every (kind, start, end) in ``text``, as end-exclusive code point offsets.

    An assignment's span covers its value; with ``whole_matches`` it starts at the keyword. Spans of different kinds
    may overlap. Null text is treated as empty and has no spans. Duplicate rows get identical results and don't affect
    the thresholds, and empty input gives empty output. Other columns are preserved, except that an existing
    ``secrets`` column is replaced. The corpus is read twice, and only candidate digests are shuffled.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate)

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (list(map(tuple, _find_spans_in_bytes(data, thresholds, whole_matches))),)
            for data in texts
        ]

    return with_computed_columns(
        docs,
        to_utf8_bytes("text"),
        scan_batch,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def redact(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each contiguous range covered by ``spans`` with one placeholder. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` detects in ``text``, preserving all rows and columns.

    Texts without a secret, including nulls, are left unchanged.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate)
    redacted_col = unique_column_name(docs, "_redacted")

    def redact_batch(texts: list[bytes]) -> Iterator[tuple]:
        for data in texts:
            spans = _find_spans_in_bytes(data, thresholds)
            yield (
                (
                    redact(data.decode(errors="replace"), spans, placeholder)
                    if spans
                    else None
                ),
            )

    scanned = with_computed_columns(
        docs, to_utf8_bytes("text"), redact_batch, f"{redacted_col} string"
    )
    return scanned.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
