from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from reachmart.llm import language, queries
from reachmart.llm.language import ByteNetwork, TrainingConfig
from tests.compare import rows
from tests.landed import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [(lang, prose(seed, 60, lang)) for lang in SYLLABLES for seed in range(30)]
SHORT_TRAINING = TrainingConfig(steps=120)


@pytest.fixture(scope="module")
def model(spark) -> ByteNetwork:
    return language.fit_language_model(
        make_df(spark, LABELLED_SCHEMA, EXAMPLES), SHORT_TRAINING
    )


def test_identifies_language_of_held_out_documents(spark, small_folder):
    labels = dict(
        rows(pq.read_table(f"{small_folder}/documents.parquet"), "doc_id", "lang")
    )
    actual = rows(queries.document_languages(spark, small_folder))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    ]
    assert all(0 <= score <= 1 for *_, score in actual)
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data = [
        (n, prose(n, 30), "aa" if zlib.crc32(str(n).encode()) % 5 else "hidden")
        for n in range(40)
    ]
    make_df(spark, "doc_id long, text string, lang string", data).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.document_languages(spark, str(tmp_path))
    assert set(rows(actual, "held_out", "lang_pred")) == {(False, "aa"), (True, "aa")}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        ("a", "b", "c"),
        *(w.astype(float) for w in ByteNetwork.untrained("abc", rng).weights),
    )
    windows = rng.integers(256, size=(6, 40), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(
            network.window_probabilities(windows)[np.arange(6), labels]
        ).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        step *= weight != 0 if weight is network.filters else 1
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(model):
    ((predicted, score),) = model.predict(
        [f"{prose(50, 3000)} {prose(51, 9000, 'bb')}".encode()]
    )
    assert (predicted, score) == ("bb", pytest.approx(0.78, abs=0.05))


def test_training_sample_is_bounded_and_independent_of_order_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        language, "train_network", lambda examples, training: sorted(examples)
    )
    config = TrainingConfig(max_documents=30)
    invalid_rows = [(None, "text"), ("dd", None), ("dd", "123 ?")]
    sample = language.fit_language_model(
        make_df(spark, LABELLED_SCHEMA, EXAMPLES), config
    )
    assert len(sample) <= 30 and {lang for lang, _ in sample} == SYLLABLES.keys()
    noisy_df = make_df(
        spark, LABELLED_SCHEMA, EXAMPLES[::-1] + EXAMPLES[:1] * 200 + invalid_rows
    ).repartition(5)
    assert language.fit_language_model(noisy_df, config) == sample
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_model(noisy_df, replace(config, max_languages=2))


def test_edge_case_rows(spark, model):
    data = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀"), (2, prose(60, 5, "cc"))]
    docs = with_clashing_columns(documents(spark, data))
    result = language.identify_languages(docs, model)
    actual = rows(result.select("doc_id", "text", "lang_pred", "score"))
    assert len(actual) == len(data)
    for _, text, predicted, score in actual:
        assert (
            (predicted == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
    assert_extra_columns_preserved(result, "lang_pred", "score")
    filtered_df = language.filter_by_language(
        docs.filter("doc_id IN (1, 2, 9001, 9007)"), model, languages=["cc"]
    )
    assert (filtered_df.columns, rows(filtered_df.select("doc_id"))) == (
        docs.columns,
        [(2,)],
    )
    assert language.filter_by_language(docs, model, min_score=1.1).isEmpty()


def test_empty_input(spark, model):
    assert language.identify_languages(documents(spark, []), model).isEmpty()
    assert language.fit_language_model(make_df(spark, LABELLED_SCHEMA, [])).predict(
        [b"text"]
    ) == [("und", 0)]
