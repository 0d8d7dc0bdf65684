from __future__ import annotations

import random

from reachmart.llm.secret_scan import find_spans, may_hold_secret
from tests.llm.corpus import prose

# Synthetic credential fragments, at and just below each minimum length.
TEXT_FRAGMENTS = [
    *"PassWord passwd SECRET token apiKey API_KEY : = ' é abcde abcdef AKIA".split(),
    *(" ", "Q7" * 8, "0f" * 12, "x9+Kq/2Zr_7-LmT4wB8", "x9Kq2Zr7LmT4wB8dY3nV"),
]


def test_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 4))) for _ in range(20_000)
    ]
    spans_by_text = {text: spans for text in texts if (spans := find_spans(text, {}))}
    assert {span.kind for spans in spans_by_text.values() for span in spans} == {
        "assign",
        "access",
        "hex",
        "random",
    }
    assert all(may_hold_secret(text.encode()) for text in spans_by_text)


def test_prefilter_excludes_plain_prose():
    assert not any(
        map(
            may_hold_secret, [b"", b"a secret token", f"note: {prose(1, 500)}".encode()]
        )
    )
