from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachmart.llm import mixing, queries
from reachmart.llm.mixing import MixtureConfig
from tests.compare import plans_written, rows
from tests.landed import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, source string, text string"
SOURCE_SIZES = {"hot": 2000, "middle": 500, "small": 200, None: 100}
MAX_DOC_LENGTH = 9


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_df(
        spark,
        DOCS_SCHEMA,
        [
            (n, source, "word " * (1 + n % MAX_DOC_LENGTH))
            for n, source in enumerate(sources)
        ],
    )


def entropy(weights) -> float:
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


@pytest.mark.parametrize(
    "mixture, binding",
    [
        (MixtureConfig(0.9, 100), "entropy"),
        (MixtureConfig(1, 100), "entropy"),
        (MixtureConfig(1, 2.5), "repeats"),
        (MixtureConfig(0.1), ""),
    ],
)
def test_exponent_satisfies_binding_constraint(docs, mixture, binding):
    plan = mixing.plan_mixture(docs, mixture).toArrow()
    tokens = plan["tokens"].to_numpy()
    weights = plan["weight"].to_numpy()
    (exponent,) = set(plan["exponent"].to_pylist())
    assert weights == pytest.approx(tokens**exponent / (tokens**exponent).sum())
    if binding == "entropy":
        assert entropy(weights) == pytest.approx(mixture.target_entropy, abs=1e-6)
    elif binding == "repeats":
        assert (weights * tokens.sum() / tokens).max() == pytest.approx(
            mixture.max_repeats, abs=1e-5
        )
    else:
        assert (exponent, plan["budget"].to_pylist()) == (1, tokens.tolist())


@pytest.mark.parametrize(
    "mixture",
    [MixtureConfig(0.99, 4), MixtureConfig(size=0.3)],
    ids=["repeating", "sampling"],
)
def test_source_budget_is_filled_with_full_epochs_then_blocks(
    docs, many_tasks, mixture
):
    budgets = dict(rows(mixing.plan_mixture(docs, mixture), "source", "budget"))
    mixed = rows(
        mixing.mix_sources(docs, mixture), "source", "doc_id", "epoch", "block_order"
    )
    assert len({row[:3] for row in mixed}) == len(mixed)
    for source, size in SOURCE_SIZES.items():
        source_rows = [row for row in mixed if row[0] == source]
        assert (
            0
            <= budgets[source]
            - sum(1 + doc_id % MAX_DOC_LENGTH for _, doc_id, _, _ in source_rows)
            < MAX_DOC_LENGTH
        )
        docs_per_epoch = Counter(epoch for _, _, epoch, _ in source_rows)
        last_epoch = max(docs_per_epoch)
        assert [docs_per_epoch[epoch] for epoch in range(last_epoch)] == [
            size
        ] * last_epoch
        assert last_epoch < mixture.max_repeats
        n_blocks = len(
            {
                block_order
                for _, _, epoch, block_order in source_rows
                if epoch == last_epoch
            }
        )
        assert n_blocks == pytest.approx(
            docs_per_epoch[last_epoch] / math.sqrt(size), abs=2.5
        )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_rows(df, seed: int) -> list[tuple]:
        return rows(
            mixing.mix_sources(df, MixtureConfig(seed=seed)),
            "doc_id",
            "epoch",
            "block_order",
        )

    assert (
        sample_rows(docs.repartition(7), 0)
        == sample_rows(docs, 0)
        != sample_rows(docs, 1)
    )


def test_sample_is_mixed_without_python_udfs_or_text_shuffle(
    spark, small_folder, sample
):
    with plans_written() as plans:
        mixed = queries.temperature_mix(spark, small_folder)
    final_plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert plans and not any(
        keyword in plan
        for plan in [*plans, final_plan]
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert "hashpartitioning" not in final_plan
    assert set(rows(mixed, "doc_id", "text")) < set(sample)


def test_edge_case_rows(spark):
    data = [(doc_id, "odd", text) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "wordless", ""),
        (2, "wordless", None),
    ]
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, data))
    upsampled_df = mixing.mix_sources(docs, MixtureConfig(size=2))
    assert Counter(rows(upsampled_df.select("doc_id", "text"))) == Counter(
        EDGE_CASE_ROWS * 2
    )
    assert_extra_columns_preserved(upsampled_df, "epoch")
    row_weighted_df = mixing.resample(docs, MixtureConfig(0), tokens=F.lit(1))
    assert (row_weighted_df.columns, row_weighted_df.count()) == (
        docs.columns,
        len(data),
    )


def test_empty_input_and_infeasible_config(spark):
    assert mixing.mix_sources(make_df(spark, DOCS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="max_repeats"):
        MixtureConfig(max_repeats=1, size=2)
