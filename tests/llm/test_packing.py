from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
import tokenizers

from reachmart.llm import packing, queries
from reachmart.llm.packing import PackingConfig
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

EOS_TOKEN_ID = 50256


def assert_lossless(
    packed, docs: list[tuple], tokenizer_path: str, seq_len: int
) -> None:
    """Assert that all documents are complete, split only at multiples of ``seq_len``, with correct position IDs and padding."""
    reference = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in docs:
        ids = [
            *reference.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update(
            (doc_id, start, tuple(ids[start : start + seq_len]))
            for start in range(0, len(ids), seq_len)
        )
    matrices = [
        packing.as_matrix(packed[name], seq_len).tolist()
        for name in ("input_ids", "position_ids")
    ]
    for row, ids, positions in zip(packed.to_pylist(), *matrices, strict=True):
        offsets = row["cu_seqlens"]
        assert offsets[-1] == row["n_tokens"] and set(ids[offsets[-1] :]) <= {
            EOS_TOKEN_ID
        }
        assert positions == [
            pos
            for start, end in pairwise([*offsets, seq_len])
            for pos in range(end - start)
        ]
        segments = [tuple(ids[start:end]) for start, end in pairwise(offsets)]
        actual.update(zip(row["doc_ids"], row["doc_offsets"], segments, strict=True))
    assert actual == expected
    assert len(set(rows(packed, "shard", "sequence"))) == packed.num_rows


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    rng = random.Random(capacity)
    sizes = [rng.randint(1, capacity) for _ in range(500)]
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    sequences = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[index] for index in sequence) for sequence in sequences
    ) == sorted(loads)


def test_sample_is_packed_losslessly_with_little_padding(
    spark, small_folder, sample, byte_tokenizer
):
    packed = queries.packed_sequences(spark, small_folder).toArrow()
    assert_lossless(packed, sample, byte_tokenizer, 2048)
    assert packed["n_tokens"].to_numpy().mean() > 0.99 * 2048


def test_packing_edge_case_and_duplicate_rows_is_independent_of_partitioning(
    spark, many_tasks, byte_tokenizer
):
    data = EDGE_CASE_ROWS + [(1, "again and again")] * 900
    config = PackingConfig(sequence_length=128, shard_bytes=4000)
    docs = with_clashing_columns(documents(spark, data))
    packed = packing.pack_documents(docs, byte_tokenizer, config).toArrow()
    assert_lossless(packed, data, byte_tokenizer, 128)
    assert rows(
        packing.pack_documents(docs.coalesce(1), byte_tokenizer, config)
    ) == rows(packed)


def test_empty_input_writes_empty_table_with_schema(spark, byte_tokenizer, tmp_path):
    packing.write_packed(
        packing.pack_documents(documents(spark, []), byte_tokenizer),
        str(tmp_path / "packed"),
    )
    assert spark.read.parquet(str(tmp_path / "packed")).select("input_ids").isEmpty()
