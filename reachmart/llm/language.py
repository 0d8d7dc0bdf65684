"""Language identification with a small convolutional network over UTF-8 bytes.

The network consists of a byte embedding, convolution filters of several widths, global max pooling and a softmax
classifier. It is trained in numpy on a bounded sample. For inference, each full text is split into fixed-length
windows, windows from many texts are batched together, and a text's probabilities are the mean over its windows,
weighted by byte count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.llm.frames import (
    with_computed_columns,
    limit_buffers,
    unique_column_name,
    to_utf8_bytes,
)

UNDETERMINED = "und"

WINDOW = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING = b"\xff"
_WINDOWS_PER_BATCH = 16
_EXCERPT_BYTES = 8 * WINDOW


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses at most ``max_documents`` excerpts of 1 KiB, split evenly across at most ``max_languages``."""

    max_documents: int = 8000
    max_languages: int = 1000
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass
class ByteNetwork:
    """A byte-level CNN. All filters are stored in one matrix, with narrower ones zero-padded to the maximum width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: Sequence[str], rng: np.random.Generator
    ) -> ByteNetwork:
        mask = _build_filter_mask()
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], len(languages))),
            np.zeros(len(languages)),
        )
        return cls(tuple(languages), *(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return activations shaped (position, window, filter). Windows include trailing context for the filters."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        return self._classify(
            np.concatenate([self._responses(batch).max(axis=0) for batch in batches])
        )[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``weights``."""
        activations = self._responses(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        argmax_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            np.arange(len(windows))[:, None], activations.argmax(axis=0)
        ]
        grad_filters = (
            np.einsum(
                "wf,wft->tf",
                grad_pooled,
                self.embedding[argmax_bytes].reshape(*grad_pooled.shape, -1),
            )
            * _build_filter_mask()
        )
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [np.bincount(argmax_bytes.ravel(), grad, 256) for grad in grad_patches.T]
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text."""
        results = [(UNDETERMINED, 0.0)] * len(texts)
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if any(map(str.isalpha, text.decode(errors="replace")))
        ]
        if not valid_rows or not self.languages:
            return results
        starts = [
            (row, start)
            for row in valid_rows
            for start in range(0, len(texts[row]), WINDOW)
        ]
        windows = _pad_sequences(
            [
                texts[row][start : start + WINDOW + _MAX_FILTER_WIDTH - 1]
                for row, start in starts
            ]
        )
        weighted = self.window_probabilities(windows) * (
            windows[:, :WINDOW] != _PADDING[0]
        ).sum(axis=1, keepdims=True)
        sums = np.add.reduceat(
            weighted, [idx for idx, (_, start) in enumerate(starts) if start == 0]
        )
        for row, label, score in zip(
            valid_rows,
            sums.argmax(axis=1),
            sums.max(axis=1) / sums.sum(axis=1),
            strict=True,
        ):
            results[row] = (self.languages[label], float(score))
        return results


def _build_filter_mask() -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that lie within their filter's width."""
    return np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _pad_sequences(sequences: Sequence[bytes]) -> np.ndarray:
    data = b"".join(
        [
            sequence.ljust(WINDOW + _MAX_FILTER_WIDTH - 1, _PADDING)
            for sequence in sequences
        ]
    )
    return np.frombuffer(data, np.uint8).reshape(len(sequences), -1)


def _sample_batches(
    by_language: Sequence[Sequence[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample windows uniformly across languages. Half are truncated to mimic short texts and final windows."""
    for _ in range(config.steps):
        labels = rng.integers(len(by_language), size=config.batch_size)
        windows = []
        for label, (index_frac, start_frac, size_frac) in zip(
            labels, rng.random((config.batch_size, 3)).tolist(), strict=True
        ):
            excerpt = by_language[label][int(index_frac * len(by_language[label]))]
            size = min(
                len(excerpt),
                WINDOW + _MAX_FILTER_WIDTH - 1,
                _MAX_FILTER_WIDTH + int(2 * size_frac * WINDOW),
            )
            start = int(start_frac * (len(excerpt) - size + 1))
            windows.append(excerpt[start : start + size])
        yield _pad_sequences(windows), labels


def train_network(
    examples: Sequence[tuple[str, bytes]], config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train on (language, text) pairs using Adam, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(config.seed)
    by_language: dict[str, list[bytes]] = {}
    for language, text in sorted(examples):
        by_language.setdefault(language, []).append(text)
    network = ByteNetwork.untrained(list(by_language), rng)
    if len(by_language) < 2:
        return network
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    for step, batch in enumerate(
        _sample_batches(list(by_language.values()), config, rng), 1
    ):
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            network.weights,
            network.gradients(*batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a language classifier, reading only the ``text`` and ``lang`` columns.

    Texts are sampled by hash, so training is deterministic and duplicates count once. Rows with a null label or no
    letters are ignored. If no rows remain, the model has no languages and always predicts ``und``.
    """
    limit_buffers(labelled_df.sparkSession)
    df = labelled_df.select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64(F.lit(config.seed), "text").alias("draw"),
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (
        df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(config.max_languages + 1)
        .collect()
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"more than {config.max_languages} languages are labelled")
    if not counts:
        return train_network([], config)

    quota = 0.9 * config.max_documents / len(counts)
    fractions = F.create_map(
        *[
            F.lit(item)
            for language, count in counts
            for item in (language, quota / max(count, 1))
        ]
    )
    sampled_df = df.filter(
        F.pmod("draw", F.lit(1 << 52)) / (1 << 52) < fractions[F.col("lang")]
    )
    start = F.pmod(
        F.xxhash64("draw"),
        F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1)),
    )
    excerpt = F.substring(to_utf8_bytes("text"), start.cast("int") + 1, _EXCERPT_BYTES)
    excerpts_df = sampled_df.select(
        F.xxhash64("draw", "lang").alias("turn"), "lang", excerpt.alias("excerpt")
    ).distinct()
    train_df = excerpts_df.orderBy(*excerpts_df.columns).limit(config.max_documents)
    return train_network(
        [(language, bytes(text)) for _, language, text in train_df.collect()], config
    )


def identify_languages(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only, without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0. Ties go to the language that sorts first.
    Duplicate rows get identical results, and empty input gives empty output. Other columns are preserved unless
    they share a name with an output column.
    """
    return with_computed_columns(
        docs, to_utf8_bytes("text"), model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: ByteNetwork,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, classified as one of ``languages`` (default: all learned) with at least ``min_score``."""
    language_col = unique_column_name(docs, "_language")
    score_col = unique_column_name(docs, "_score")
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    scored_df = with_computed_columns(
        docs,
        to_utf8_bytes("text"),
        model.predict,
        f"{language_col} string, {score_col} double",
    )
    return scored_df.filter(
        F.col(language_col).isin(allowed_languages) & (F.col(score_col) >= min_score)
    ).drop(language_col, score_col)
