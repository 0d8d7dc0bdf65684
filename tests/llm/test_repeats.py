from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest

from reachmart.llm import queries
from reachmart.llm.repeats import RepeatSearchConfig, remove_repeats
from reachmart.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)


def reference_remove_repeats(docs: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated byte windows by brute force and return (doc_id, removed spans, kept bytes) per document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                tuple(map(tuple, spans)),
                bytes(compress(text, (~removed_mask).tolist())),
            )
        )
    return results


def collect_outcomes(df) -> Counter:
    records = df.select("doc_id", "removed_spans", "kept").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in records
    )


def fibonacci_word(steps: int) -> bytes:
    word, next_word = b"a", b"ab"
    for _ in range(steps):
        word, next_word = next_word, next_word + word
    return word


STRINGS = {
    "empty": b"",
    "mississippi": b"mississippi",
    "one symbol": b"a" * 1500,
    "periodic": b"abc" * 400,
    "fibonacci": fibonacci_word(14),
    "descending": bytes(range(255, 0, -1)),
    "two symbols": bytes(random.Random(0).choices(b"ab", k=9000)),
    "prose twice": (prose(1, 1500) + prose(2, 100) * 2).encode(),
}


@pytest.mark.parametrize("name", STRINGS)
def test_suffix_array_and_lcp_match_brute_force(name):
    text = STRINGS[name] + b"\0"
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    suffix_order = suffix_array(symbols)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    if len(text) > 1:
        predecessors, plcp = compute_permuted_lcp(symbols, suffix_order)
        assert predecessors[suffix_order[1:]].tolist() == suffix_order[:-1].tolist()
        assert plcp.tolist() == [
            len(commonprefix([text[start:], text[prev:]]))
            for start, prev in enumerate(predecessors)
        ]


def test_sample_repeat_removal_matches_reference(spark, small_folder, sample):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            sample, reference_remove_repeats(sample, 200), strict=True
        )
    ]
    assert rows(queries.repeated_passages(spark, small_folder)) == expected


def test_boundaries_overlaps_and_edge_case_rows(spark):
    shared_text = prose(20, 99)
    split_text = prose(21, 99)
    data = [
        (1, f"<{shared_text[:200]}>"),
        (2, f"({shared_text[:200]})"),
        (3, f"<{shared_text[201:400]}>"),
        (4, f"({shared_text[201:400]})"),
        (5, "y" * 200),
        (6, "z" * 201),
        *enumerate([split_text[:150], split_text[150:300], split_text[:300]], 7),
        (10, f"é{prose(22, 50)}"),
        (11, f"©{prose(22, 50)}"),
        (12, EDGE_CASE_ROWS[6][1][32_650:32_900]),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeats(with_clashing_columns(documents(spark, data)))
    expected = reference_remove_repeats(data, 200)
    assert [spans for _, spans, _ in expected[:9]] == [
        ((1, 201),),
        ((1, 201),),
        (),
        (),
        (),
        ((0, 201),),
        (),
        (),
        (),
    ]
    assert collect_outcomes(result) == Counter(expected)
    assert_extra_columns_preserved(result, "removed_spans", "kept")


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(200, 5000, 3),
        RepeatSearchConfig(31, 100, 1),
        RepeatSearchConfig(8),
    ],
    ids=repr,
)
def test_skewed_anchors_and_small_shards_do_not_affect_results(
    spark, many_tasks, search
):
    rng, base_text = random.Random(3), prose(30, 150)

    def make_near_duplicate() -> str:
        pos = rng.randrange(len(base_text))
        return base_text[:pos] + prose(pos, rng.randrange(4)) + base_text[pos + 2 :]

    texts = (
        [make_near_duplicate() for _ in range(40)]
        + [base_text] * 30
        + ["ab" * 3000, prose(31, 20) * 9]
    )
    texts += [
        prose(n, 40) + base_text[: 150 + 2 * n] + prose(100 + n, 40) for n in range(30)
    ]
    data = list(enumerate(texts))
    expected = reference_remove_repeats(data, search.min_bytes)
    assert collect_outcomes(remove_repeats(documents(spark, data), search)) == Counter(
        expected
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
