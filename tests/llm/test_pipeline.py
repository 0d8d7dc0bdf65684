from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from reachmart.llm import bpe, queries, secret_scan
from reachmart.llm.frames import stored
from tests.compare import rows
from tests.landed import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    prose,
    with_clashing_columns,
)
from tests.llm.test_simhash import brute_force_groups

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, small_folder, sample):
    non_alpha_df = make_df(spark, DOCUMENTS_SCHEMA, [(-1, "1 2 3", "en", "src0", 5)])
    docs = queries.read_table(spark, small_folder, "documents").unionByName(
        non_alpha_df
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == non_alpha_df.dtypes
        docs = stored(stage(spark, docs, small_folder), name)
        stage_outputs.append(docs.toArrow())
    language_filtered, deduplicated, redacted, mixed = (
        rows(table, "doc_id", "text") for table in stage_outputs[:4]
    )

    assert set(language_filtered) <= set(sample) and len(
        language_filtered
    ) >= 0.99 * len(sample)
    assert [doc_id for doc_id, _ in deduplicated] == sorted(
        {group for _, _, group in brute_force_groups(language_filtered)}
    )
    assert redacted != deduplicated
    for (doc_id, before), (redacted_id, after) in zip(
        deduplicated, redacted, strict=True
    ):
        assert doc_id == redacted_id and not secret_scan.find_spans(after, {})
        assert (after == before) == (not secret_scan.find_spans(before, {}))
    assert all(
        len(text) == n_chars
        for text, n_chars in rows(stage_outputs[2], "text", "n_chars")
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 2

    reference = tokenizers.Tokenizer.from_file(
        bpe.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = [
        (doc_id, np.array(reference.encode(text).ids, "<u4").tobytes())
        for doc_id, text in mixed
    ]
    assert rows(stage_outputs[4], "doc_id", "token_ids") == expected


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    data = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    data += [(n, prose(100 + n, 30), "aa", None, None) for n in range(5)]
    result = stage(
        spark, with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, data)), "unused"
    )
    assert result.count() == len(data) - {
        "language_id": 4,
        "simhash_near_dedup": 4,
    }.get(name, 0)
    assert_extra_columns_preserved(
        result,
        *(("token_ids", "n_tokens", "decoded") if name == "bpe_encoding" else ()),
    )


def test_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).select("token_ids").isEmpty()
