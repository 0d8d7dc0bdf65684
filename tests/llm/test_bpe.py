"""Test the BPE encoder against the ``tokenizers`` library and a naive pairwise merge implementation."""

from __future__ import annotations

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from reachmart.llm import bpe, queries
from reachmart.llm.prefix_encoder import CODE_POINT_TO_BYTE, PrefixEncoder
from tests.compare import rows
from tests.landed import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"   ''''stmdA\n\t\r\x0b\x1c\x85\xa0 　᠎​19²٣!.<|İΣςȩ́ß中😀\0Ɤ",
    *[
        "'re",
        "'ll",
        "'VE",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_sample_round_trip_matches_reference_tokenizer(spark, small_folder, sample):
    reference = tokenizers.Tokenizer.from_file(
        bpe.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in sample:
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.bpe_round_trip(spark, small_folder)) == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_edge_case_texts_match_reference_tokenizer(name):
    rng = random.Random(0)
    definition = Path(bpe.resolve_tokenizer_path(name)).read_text()
    tokenizer = bpe.Tokenizer(definition)
    reference = tokenizers.Tokenizer.from_str(definition)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(8000)
    ]
    texts += [
        f"a{chr(code_point)}1 {chr(code_point)}."
        for code_point in range(0, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["a" * 5000, "ab" * 3000, " " * 1000 + "x"]
    for batch in (texts, texts[:3], [""], [" "], []):
        encoded = tokenizer.encode([text.encode() for text in batch])
        for text, ids, decoded in zip(
            batch, encoded, tokenizer.decode(encoded), strict=True
        ):
            expected = reference.encode(text, add_special_tokens=False).ids
            assert unpack_token_ids(ids) == expected, repr(text)
            assert decoded.decode() == reference.decode(
                expected, skip_special_tokens=False
            )


@pytest.mark.parametrize("seed", range(8))
def test_prefix_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            dict.fromkeys([*map(chr, CODE_POINT_TO_BYTE), *tokens])
        )
    }

    def naive_encode(word: str) -> list[int]:
        parts = list(word)
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            _, pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [vocabulary[part] for part in parts]

    words = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(200)]
    data, offsets = np.frombuffer("".join(words).encode(), np.uint8), np.cumsum(
        [0, *map(len, words)]
    )
    ids, offsets = PrefixEncoder(vocabulary, merges, "").encode(data, offsets)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(naive_encode, words)
    )


def test_edge_case_rows_round_trip(spark, byte_tokenizer):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    encoded = bpe.encode(docs, byte_tokenizer)
    for result in (
        bpe.decode(encoded, byte_tokenizer),
        bpe.encode(docs, byte_tokenizer, with_decoded=True),
    ):
        actual = rows(result.select("text", "decoded", "token_ids", "n_tokens"))
        assert len(actual) == len(EDGE_CASE_ROWS)
        assert all(
            decoded == (text or "") and len(ids) == 4 * n_tokens
            for text, decoded, ids, n_tokens in actual
        )
        assert_extra_columns_preserved(result, "token_ids", "n_tokens", "decoded")


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark, byte_tokenizer):
    sequences = [
        None,
        np.array([64, 999_999, 65], "<u4").tobytes(),
        np.array([127], "<u4").tobytes(),
    ]
    decoded = bpe.decode(
        make_df(spark, "token_ids binary", zip(sequences)), byte_tokenizer
    )
    assert rows(decoded, "decoded") == [("",), ("ab",), ("\N{REPLACEMENT CHARACTER}",)]
    assert bpe.encode(documents(spark, []), byte_tokenizer).isEmpty()


@pytest.mark.parametrize(
    "part, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_options(byte_tokenizer, part, change):
    spec = json.loads(Path(byte_tokenizer).read_text())
    spec[part] |= change
    with pytest.raises(ValueError, match="not supported"):
        bpe.Tokenizer(json.dumps(spec))
