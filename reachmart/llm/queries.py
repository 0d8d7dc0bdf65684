"""Corpus queries over a directory's ``documents`` and ``embeddings`` tables. Large outputs are reported as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.llm import (
    bpe,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
)
from reachmart.llm.frames import stored, to_utf8_bytes
from reachmart.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

LANGUAGE_FOLDS = 5
QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return whether a document is in the language classifier's 20% holdout set, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over four-word shingles and group documents linked by a Hamming distance of at most four."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of pattern matches, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        span_strings = F.transform(
            filter_spans(*kinds),
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(*secret_scan.PATTERNS), 256).alias("base_sha256"),
        format_spans(*secret_scan.KINDS).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), vectors_df, k=10
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to a near-uniform source mix of the same size, with at most two epochs per source."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        bpe.resolve_tokenizer_path(WORD_TOKENIZER),
        with_decoded=True,
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them out, and read them back."""
    packed = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        bpe.resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return packing.write_packed(packed, new_scratch_path(spark, "packed"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more, returning per-document removal counts and a digest of the remaining text."""
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"),
        repeats.RepeatSearchConfig(min_bytes=200),
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return stored(quality.add_quality_metrics(docs_df).drop("text"), "ledger")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its results under the base and standard policies, and its failed rules."""
    evaluated_df = quality.apply_policy(
        _materialize_quality_metrics(spark, data_dir), quality.STANDARD_POLICY
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality.BASE_POLICY.rejects().alias("base_failed")
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        base_failed,
        "kept",
        "policy",
        "failure_bits",
        "failed_rules",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words affected by dropping or adding the rule."""
    return quality.compute_ablations(_materialize_quality_metrics(spark, data_dir))
