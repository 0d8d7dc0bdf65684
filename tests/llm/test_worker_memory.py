"""Tests for Python worker batch sizes and memory retained after a task. All texts are synthetic."""

from __future__ import annotations

import gc
import pickle
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reachmart.llm import bpe, frames, language
from tests.compare import rows

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
VECTORED_IO_SETTING = "parquet.hadoop.vectored.io.enabled"


@pytest.mark.parametrize(
    "settings, limit", [({}, 4 << 20), ({ARROW_BATCH_BYTES_SETTING: "8m"}, 8 << 20)]
)
def test_arrow_batches_of_long_texts_respect_byte_limit(
    spark, configure, settings, limit
):
    def measure_batches(batches):
        return (
            pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    configure(settings)
    docs_df = spark.range(2000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    row_counts, batch_bytes = zip(
        *rows(frames.map_batches(docs_df, measure_batches, "texts long, size long")),
        strict=True,
    )
    assert sum(row_counts) == 2000
    assert max(batch_bytes) == pytest.approx(limit, rel=0.01)


def test_workers_release_tokenizer_when_running_other_tasks(spark, byte_tokenizer):
    def count_live_tokenizers(values):
        gc.collect()
        return [(sum(type(obj) is bpe.Tokenizer for obj in gc.get_objects()),)] * len(
            values
        )

    docs_df = spark.range(32, numPartitions=32).select(
        F.col("id").cast("string").alias("text")
    )
    assert rows(bpe.encode(docs_df, byte_tokenizer), "n_tokens") == [(1,)] * 32
    assert (
        rows(
            frames.with_computed_columns(
                docs_df, F.col("text"), count_live_tokenizers, "held long"
            ),
            "held",
        )
        == [(0,)] * 32
    )


def test_pickled_tokenizer_is_small_and_produces_the_same_ids(byte_tokenizer, sample):
    tokenizer = bpe.Tokenizer(Path(byte_tokenizer).read_text())
    pickled = pickle.dumps(tokenizer)
    texts = [text.encode() for _, text in sample]
    assert len(pickled) < 8 << 20
    assert pickle.loads(pickled).encode(texts) == tokenizer.encode(texts)


def test_text_scan_does_not_retain_column_chunks_off_heap(spark, tmp_path):
    def get_direct_memory_bytes():
        management = spark._jvm.java.lang.management
        pools = management.ManagementFactory.getPlatformMXBeans(
            management.BufferPoolMXBean._java_lang_class
        )
        return sum(pool.getMemoryUsed() for pool in pools if pool.getName() == "direct")

    texts = [random.Random(seed).randbytes(2000).hex() for seed in range(16_000)]
    path = tmp_path / "docs.parquet"
    pq.write_table(
        pa.table({"text": texts, "lang": ["en"] * len(texts)}), path, compression="none"
    )
    bytes_before = get_direct_memory_bytes()
    assert language.fit_language_model(
        spark.newSession().read.parquet(str(path))
    ).languages == ("en",)
    assert get_direct_memory_bytes() - bytes_before < path.stat().st_size / 4


def test_texts_are_scanned_in_small_batches(spark):
    session = spark.newSession()
    frames.map_batches(session.range(1), iter, "id long")
    assert session.conf.get(SCAN_BATCH_SIZE_SETTING) == "128"


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_explicit_session_scan_settings_are_preserved(spark, prefix):
    session = spark.newSession()
    session.conf.set(SCAN_BATCH_SIZE_SETTING, "1000")
    session.conf.set(prefix + VECTORED_IO_SETTING, "true")
    frames.map_batches(session.range(1), iter, "id long")
    assert (
        session.conf.get(SCAN_BATCH_SIZE_SETTING),
        session.conf.get(VECTORED_IO_SETTING, "true"),
    ) == ("1000", "true")


def test_tokenizer_batches_are_at_most_one_mebibyte(spark, monkeypatch):
    # The stub returns as many token IDs per text as there are texts in the batch.
    stub_tokenizer = SimpleNamespace(
        encode=lambda texts: [bytes(bpe.ID_TYPE.itemsize * len(texts))] * len(texts)
    )
    monkeypatch.setattr(bpe, "shared_tokenizer", lambda *_: lambda: stub_tokenizer)
    docs_df = spark.range(1000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_bytes = [
        10_000 * batch_size
        for (batch_size,) in rows(bpe.encode(docs_df, "unused"), "n_tokens")
    ]
    assert len(batch_bytes) == 1000
    assert max(batch_bytes) <= 1 << 20
