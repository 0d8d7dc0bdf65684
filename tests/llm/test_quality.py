from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reachmart.llm import quality, queries
from reachmart.llm.quality import POLICIES, RULES, QualityPolicy
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = [prose(n, 12) for n in range(6)]
CLEAN_TEXT = "\n".join(LINES)

# Synthetic test data: one failing text per rule.
LOW_QUALITY_TEXTS = {
    "few_words": prose(1, 19),
    "repeated_windows": f"{CLEAN_TEXT} {prose(9, 30)} {prose(9, 30)}",
    "many_words": prose(1, 100_001),
    "short_words": " ".join(CLEAN_TEXT),
    "long_words": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 9),
    "letterless_words": CLEAN_TEXT.replace(" ", " -- ", 30),
    "duplicate_lines": "\nyes\n".join(LINES),
    "duplicate_line_chars": "\n".join([CLEAN_TEXT, *["x" * 200] * 2]),
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_lines": "...\n".join(LINES),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "digits": CLEAN_TEXT.replace(" ", "12345 "),
    "upper_case": CLEAN_TEXT.upper(),
    "broken_encoding": CLEAN_TEXT.replace("e", "\N{REPLACEMENT CHARACTER}"),
}


def reference_measurements(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_reference_and_verdicts_mostly_match_labels(
    spark, small_folder, sample
):
    result = queries.quality_verdicts(spark, small_folder).toArrow()
    assert rows(result, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_measurements(text)) for doc_id, text in sample
    ]
    labels = dict(
        rows(pq.read_table(f"{small_folder}/labels.parquet"), "doc_id", "quality")
    )
    confusion_matrix = Counter()
    for row in result.to_pylist():
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
        confusion_matrix[labels.get(row["doc_id"]), row["kept"]] += not row[
            "base_failed"
        ]
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
    )


def test_each_rule_sets_its_failure_bit_and_policies_apply_without_text_column(spark):
    data = [
        (-1, CLEAN_TEXT),
        *((bit, LOW_QUALITY_TEXTS[name]) for bit, name in enumerate(RULES)),
    ]
    metrics_df = quality.add_quality_metrics(documents(spark, data)).drop("text")
    failure_bits = dict(rows(metrics_df, "doc_id", "failure_bits"))
    assert failure_bits.pop(-1) == 0
    assert all(bitmask >> bit & 1 for bit, bitmask in failure_bits.items())
    bullets_df = metrics_df.filter(f"doc_id = {list(RULES).index('bullet_lines')}")
    assert [
        rows(quality.apply_policy(bullets_df, policy), "policy", "kept", "failed_rules")
        for policy in POLICIES
    ] == [
        [("base-1", True, "")],
        [("standard-1", True, "")],
        [("strict-1", False, "bullet_lines")],
    ]


def test_released_policy_masks_are_stable():
    assert [policy.mask for policy in POLICIES] == [
        0b11,
        0b111100101111011,
        0b111111111111111,
    ]
    with pytest.raises(ValueError, match="no_such_rule"):
        QualityPolicy("broken", ("no_such_rule",))


def test_ablations_match_reapplying_policy_with_each_rule_toggled(spark, small_folder):
    metrics = rows(
        queries.quality_verdicts(spark, small_folder), "failure_bits", "n_words"
    )
    ablations = {
        (row["policy"], row["rule"]): row
        for row in queries.quality_ablations(spark, small_folder).collect()
    }
    assert len(ablations) == len(POLICIES) * len(RULES)
    for policy in POLICIES:
        baseline_word_counts = [
            n_words for bits, n_words in metrics if not bits & policy.mask
        ]
        for bit, rule in enumerate(RULES):
            toggled_policy, row = (
                QualityPolicy("switched", tuple(set(policy.rules) ^ {rule})),
                ablations[policy.version, rule],
            )
            toggled_word_counts = [
                n_words for bits, n_words in metrics if not bits & toggled_policy.mask
            ]
            assert (row.enforced, row.docs_kept) == (
                rule in policy.rules,
                len(baseline_word_counts),
            )
            assert row.docs_failing == sum(bits >> bit & 1 for bits, _ in metrics)
            assert row.docs_changed == abs(
                len(toggled_word_counts) - len(baseline_word_counts)
            )
            assert row.words_changed == abs(
                sum(toggled_word_counts) - sum(baseline_word_counts)
            )


def test_edge_case_metrics_match_reference_and_udf_runs_once_under_filter(spark):
    data = [
        *EDGE_CASE_ROWS,
        (1, "a " * 9),
        (2, "a " * 8),
        (3, "x\n \n \nx\r\nx\n\xa0\n\xa0"),
    ]
    metrics_df = quality.add_quality_metrics(
        with_clashing_columns(documents(spark, data))
    )
    expected = Counter((doc_id, *reference_measurements(text)) for doc_id, text in data)
    assert Counter(rows(metrics_df.select("doc_id", *BASE_COLUMNS))) == expected
    assert set(rows(metrics_df.filter("text IS NULL").select("failure_bits"))) == {(1,)}
    filtered_df = quality.apply_policy(metrics_df).filter("kept")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_extra_columns_preserved(filtered_df, "n_words", "failure_bits", "kept")


def test_empty_input(spark):
    assert quality.compute_ablations(
        quality.add_quality_metrics(documents(spark, []))
    ).isEmpty()
