"""Temperature mixing: resampling sources to weights proportional to a power of their token shares.

An exponent of 1 keeps the original shares and 0 weights all sources equally. The exponent is found by bisection,
until the weights reach a target entropy or the smallest source reaches its repetition limit. Each source's token
budget is filled with full epochs over its documents, then with a prefix of a seeded permutation of its blocks.

Only the DataFrame API is used. A source of n documents has about sqrt(n) blocks of sqrt(n) documents. Running totals
are needed only across blocks and within the cutoff block, so no single task has to process the largest source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.llm.frames import (
    stored,
    unique_column_name,
    to_utf8_bytes,
    explode_structs,
)
from reachmart.operators.joins import lookup

_HALVINGS_PER_PASS, _PASSES = 8, 3


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    ``target_entropy`` is a fraction of the entropy of uniform weights; sources already that balanced are not
    reweighted. ``max_repeats`` caps the epochs over any source and takes precedence over the entropy target.
    ``size`` is the output token count as a multiple of the input's.
    """

    target_entropy: float = 0.999
    max_repeats: float = 2.0
    size: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie in [0, 1]")
        if not 0 < self.size <= self.max_repeats:
            raise ValueError("size must be positive and can't exceed max_repeats")


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+"))


def _draw(config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", to_utf8_bytes("text"))


def _get_document_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    return docs.select(
        "source", _draw(config).alias("draw"), token_count.alias("tokens")
    )


def _find_exponent(
    sources_df: DataFrame, config: MixtureConfig, num_sources: int, total_tokens: int
) -> float:
    """Find the smallest exponent within the entropy and repetition limits; both measures fall as it increases.

    Each pass over the sources evaluates every possible midpoint of the next eight bisection steps.
    """
    low = 0.0
    high = 1.0
    steps = 1 << _HALVINGS_PER_PASS
    for _ in range(_PASSES):
        step_size = (high - low) / steps
        candidates_df = sources_df.select(
            "tokens", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
        )
        candidates_df = candidates_df.withColumn(
            "exponent", low + step_size * F.col("step")
        )
        raw_weight = F.pow("tokens", "exponent")
        entropy = F.log(F.sum(raw_weight)) - F.sum(
            raw_weight * F.log(raw_weight)
        ) / F.sum(raw_weight)
        repeats = (
            F.max(raw_weight / F.col("tokens"))
            / F.sum(raw_weight)
            * (config.size * total_tokens)
        )
        within_limits = (
            entropy <= config.target_entropy * math.log(num_sources) + 1e-12
        ) & (repeats <= config.max_repeats)
        min_exponent = (
            candidates_df.groupBy("exponent")
            .agg(within_limits.alias("within"))
            .filter("within")
            .agg(F.min("exponent"))
            .first()[0]
        )
        high = high if min_exponent is None else min_exponent
        if high == low:
            break
        low = high - step_size
    return high


def _compute_budgets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    totals_df = sizes_df.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    sources_df = stored(totals_df.filter("tokens > 0").hint("rebalance"), "sources")
    num_sources, total_tokens = sources_df.agg(F.count("*"), F.sum("tokens")).first()
    exponent = (
        _find_exponent(sources_df, config, num_sources, total_tokens)
        if num_sources > 1
        else 1.0
    )
    raw_weight = F.pow("tokens", F.lit(exponent))
    # Sum as decimal so that the budgets don't depend on aggregation order.
    weight = raw_weight / float(
        sources_df.agg(F.sum(raw_weight.cast("decimal(30,12)"))).first()[0] or 1
    )
    budget = F.round(weight * (config.size * (total_tokens or 0))).cast("long")
    max_budget = F.floor(F.col("tokens") * config.max_repeats)
    return sources_df.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget, max_budget),
        }
    )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each source's ``documents`` and ``tokens`` counts, ``exponent``, ``weight`` and token ``budget``."""
    return _compute_budgets(_get_document_sizes(docs, config, tokens), config)


def _block_order(
    config: MixtureConfig, doc_hash: Column, num_blocks: Column, epoch: Column
) -> Column:
    """Return the sort key of a document's block in its source's permutation for ``epoch``."""
    return F.xxhash64(F.lit(config.seed), "source", epoch, F.pmod(doc_hash, num_blocks))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each source's first ``order_col`` value to exceed the budget ``left``, and the budget left before it."""
    totals_df = df.groupBy("source", "left", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("tokens")
    remaining_df = totals_df.withColumn("left", F.col("left") - preceding_tokens)
    return remaining_df.filter(
        (F.col("left") >= 0) & (F.col("left") < F.col("tokens"))
    ).drop("tokens")


def _compute_quotas(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's number of ``blocks`` and full ``passes``, and its partial epoch's (block, draw) cutoff."""
    quotas_df = _compute_budgets(sizes_df, config).select(
        "source",
        F.ceil(F.sqrt("documents")).alias("blocks"),
        F.expr("budget div tokens").alias("passes"),
        (F.col("budget") % F.col("tokens")).alias("left"),
    )
    block_key = _block_order(config, F.col("draw"), F.col("blocks"), F.col("passes"))
    doc_blocks_df = lookup(
        sizes_df, quotas_df.filter(F.col("left") > 0), ["source"]
    ).withColumn("block", block_key)
    cutoff_blocks_df = stored(
        _find_budget_cutoff(doc_blocks_df, "block"), "last-blocks"
    )
    cutoffs_df = _find_budget_cutoff(
        lookup(doc_blocks_df.drop("left"), cutoff_blocks_df, ["source", "block"]),
        "draw",
    )
    cutoff = F.when(F.col("draw").isNotNull(), F.array(block_key, "draw"))
    quotas_df = lookup(quotas_df, cutoffs_df.drop("left"), ["source"], "left")
    return stored(
        quotas_df.select("source", "blocks", "passes", cutoff.alias("stop")), "quotas"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document per epoch, with a zero-based ``epoch`` and a ``block_order``.

    Sorting by ``block_order`` interleaves the permuted blocks of all sources and epochs. ``tokens`` is each row's
    size and defaults to its word count. A source never exceeds its budget and falls short by less than one document;
    for this purpose, rows with the same id, text and source count as one larger document. Sampling is deterministic
    for the same rows and seed.

    A null source is treated as its own source. Null or negative sizes count as zero; such rows are sampled with
    their block, and sources with no tokens are dropped. Empty input gives empty output. Other columns are preserved
    unless they share a name with an output column. Documents are shuffled only if the per-source quota table is
    too large to broadcast.
    """
    return _build_mixture(docs, config, tokens, "epoch", "block_order")


def resample(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the same rows as ``mix_sources``, preserving the schema of ``docs``."""
    temp_cols = unique_column_name(docs, "_epoch"), unique_column_name(docs, "_order")
    return _build_mixture(docs, config, tokens, *temp_cols).drop(*temp_cols)


def _build_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None,
    epoch_col: str,
    order_col: str,
) -> DataFrame:
    quotas_df = _compute_quotas(
        stored(_get_document_sizes(docs, config, tokens), "sizes"), config
    )
    quota_col = unique_column_name(docs, "_quota")
    hash_col = unique_column_name(docs, "_draw")
    quota = F.col(quota_col)
    joined_df = docs.join(
        quotas_df.select(F.struct("*").alias(quota_col)),
        F.col("source").eqNullSafe(quota["source"]),
    )

    def get_block_key(epoch: Column) -> Column:
        return _block_order(config, F.col(hash_col), quota["blocks"], epoch)

    in_partial_epoch = F.array(get_block_key(quota["passes"]), hash_col) < quota["stop"]
    epochs = F.filter(
        F.sequence(F.lit(0), quota["passes"]),
        lambda epoch: (epoch < quota["passes"]) | in_partial_epoch,
    )
    copies = F.transform(
        epochs,
        lambda epoch: F.struct(
            epoch.alias(epoch_col), get_block_key(epoch).alias(order_col)
        ),
    )
    return explode_structs(
        joined_df.withColumn(hash_col, _draw(config)), copies, [epoch_col, order_col]
    ).drop(quota_col, hash_col)
