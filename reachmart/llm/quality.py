"""Heuristic quality filtering based on per-document metrics and a bitmask of failed rules.

Texts are scanned once, and later steps need only the metrics table: a policy is a mask over the failure bits, and
an ablation is an aggregation over the few distinct bit patterns. Rules and policies are append-only, so that
stored metrics and past filtering decisions keep their meaning.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.llm.frames import with_computed_columns, to_utf8_bytes

REPEAT_WINDOW = 8

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "·", "▪"))
_ELLIPSES = (b"...", "…".encode())
_LETTERLESS_WORD_PATTERN = re.compile(rb"\s[^\sA-Za-z\x80-\xff]++(?!\S)")


class TextMetrics(NamedTuple):
    """Quality metrics for one text. Words are split on ASCII whitespace, and blank lines are not counted."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_digits: int
    n_upper: int
    n_replacement_chars: int
    n_letterless_words: int
    top_word_count: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    dup_line_chars: int
    n_bullet_lines: int
    n_ellipsis_lines: int


# Maps each rule name to its failure condition, a SQL predicate over the metrics. A rule's position is its bit index.
# Most thresholds follow those published for the MassiveWeb corpus (Rae et al., 2021).
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "duplicate_line_chars": "100 * dup_line_chars > 20 * word_chars",
    "bullet_lines": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "digits": "100 * n_digits > 30 * word_chars",
    "upper_case": "100 * n_upper > 50 * word_chars",
    "broken_encoding": "100 * n_replacement_chars > word_chars",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set: a document is kept unless it fails one of ``rules``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    def rejects(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("base-1", ("few_words", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "letterless_words",
        "duplicate_line_chars",
        "one_word_dominates",
        "digits",
        "upper_case",
        "broken_encoding",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "many_words",
        "duplicate_lines",
        "bullet_lines",
        "ellipsis_lines",
    ),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _count_bytes(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _SPACE + _CONTINUATION_BYTES))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then compared exactly."""
    ngrams = zip(
        *[islice(words, offset, None) for offset in range(REPEAT_WINDOW)], strict=False
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[start : start + REPEAT_WINDOW]) for start in starts)
    repeat_starts = [
        start
        for start in starts
        if counts[tuple(words[start : start + REPEAT_WINDOW])] > 1
    ]
    return int(np.minimum(np.diff([*repeat_starts, len(words)]), REPEAT_WINDOW).sum())


def compute_text_metrics(text: bytes) -> TextMetrics:
    words = text.split()
    line_counts = Counter(
        line for line in text.split(b"\n") if line and not line.isspace()
    )
    return TextMetrics(
        n_words=len(words),
        word_chars=_count_word_chars(text),
        n_symbols=_count_bytes(text, _SYMBOLS),
        n_digits=_count_bytes(text, b"0123456789"),
        n_upper=_count_bytes(text, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        n_replacement_chars=text.count("\N{REPLACEMENT CHARACTER}".encode()),
        n_letterless_words=len(_LETTERLESS_WORD_PATTERN.findall(b" " + text)),
        top_word_count=max(Counter(words).values(), default=0),
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_counts.total(),
        n_dup_lines=line_counts.total() - len(line_counts),
        dup_line_chars=sum(
            (count - 1) * _count_word_chars(line)
            for line, count in line_counts.items()
            if count > 1
        ),
        n_bullet_lines=sum(
            count
            for line, count in line_counts.items()
            if line.lstrip().startswith(_BULLETS)
        ),
        n_ellipsis_lines=sum(
            count
            for line, count in line_counts.items()
            if line.rstrip().endswith(_ELLIPSES)
        ),
    )


def add_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Add ``TextMetrics`` columns computed over the full ``text``, and ``failure_bits`` with one bit per failed rule.

    A null text has no words, so all its counts are zero and it fails only ``few_words``. Rows are processed
    independently: duplicates get identical results, and empty input returns no rows. Existing columns are preserved
    unless their names collide with the new ones.
    """
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics_df = with_computed_columns(
        docs_df,
        to_utf8_bytes("text"),
        lambda texts: [tuple(compute_text_metrics(text)) for text in texts],
        schema,
    )
    bits = [
        F.shiftleft(F.expr(predicate).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    ]
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and the policy's comma-separated ``failed_rules``."""
    failed_rules = [
        F.when(QualityPolicy(name, (name,)).rejects(), name)
        for name in RULES
        if name in policy.rules
    ]
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": ~policy.rejects(),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy, from a single aggregation of the metrics by bit pattern.

    ``docs_failing`` counts documents that fail the rule, and ``docs_kept`` those that pass the policy.
    ``docs_changed`` and ``words_changed`` count what would be recovered by dropping an ``enforced`` rule, or
    filtered out by adding an unenforced one. ``always_with_bits`` is a bitmask of the other rules failed by every
    document that fails this one. Empty input returns no rows.
    """
    patterns_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_masks = F.create_map(
        *[F.lit(item) for policy in policies for item in (policy.version, policy.mask)]
    )
    exploded_df = patterns_df.select(
        "*", F.explode(policy_masks).alias("policy", "mask")
    )
    exploded_df = exploded_df.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )

    rule_mask = F.expr("shiftleft(1L, bit)")
    failure_bits = F.col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(rule_mask) != 0
    passes_policy = failure_bits.bitwiseAND(F.col("mask")) == 0
    outcome_changes = passes_policy != (
        failure_bits.bitwiseAND(rule_mask.bitwiseXOR(F.col("mask"))) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return exploded_df.groupBy(
        "policy",
        "rule",
        "bit",
        (rule_mask.bitwiseAND(F.col("mask")) != 0).alias("enforced"),
    ).agg(
        sum_if("docs", fails_rule).alias("docs_failing"),
        sum_if("docs", passes_policy).alias("docs_kept"),
        sum_if("docs", outcome_changes).alias("docs_changed"),
        sum_if("words", outcome_changes).alias("words_changed"),
        F.bit_and(F.when(fails_rule, failure_bits.bitwiseXOR(rule_mask))).alias(
            "always_with_bits"
        ),
    )
