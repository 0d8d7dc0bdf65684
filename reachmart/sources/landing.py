"""Ingest JSON Lines files from the landing zone into the raw response tables.

A raw table stores accepted and failed responses in separate partitions. Jobs read both, since failures
identify what to refetch. Lines that don't parse as a response are written verbatim to ``malformed/<table>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.numbers import array_size_or_zero, or_zero, sum_aggregates
from reachmart.functions.text import parse_json_object
from reachmart.operators.audits import union_all
from reachmart.operators.joins import lookup
from reachmart.operators.picking import earliest
from reachmart.scratch import materialize
from reachmart.session import run_concurrently
from reachmart.sources import folders
from reachmart.sources.raw import RawTables, build_file_stream_reader, succeeded
from reachmart.sources.schemas import RESPONSE_TABLES

# Name of the entries array in the response body, for tables that have one.
ENTRY_ARRAYS = {
    "channel_responses": "items",
    "playlist_pages": "items",
    "video_responses": "items",
    "report_pages": "rows",
    "mail_list_pages": "lists",
    "mail_growth_responses": "history",
    "mail_campaign_pages": "campaigns",
}

FILES_PER_BATCH = 100_000

_COUNT_COLUMNS = ("lines", "malformed", "repeated", "failed", "accepted", "entries")


def ingest(
    landing_folder: str, raw: RawTables, tables: Sequence[str] = tuple(RESPONSE_TABLES)
) -> DataFrame:
    """Append deduplicated responses from ``<landing_folder>/<table>`` to each raw table, reading each file once.

    Returns one row per table that counts every line ingested so far as ``malformed``, ``repeated``,
    ``failed`` or ``accepted``, with the number of ``entries`` in the accepted responses.
    """
    tasks = [
        partial(_ingest_new_files, f"{landing_folder}/{table}", raw, table)
        for table in tables
    ]
    return union_all(run_concurrently(raw.spark, *tasks))


def _ingest_new_files(folder: str, raw: RawTables, table: str) -> DataFrame:
    state_path = f"{raw.folder}/ingested/{table}"
    folders.mkdirs(raw.spark, raw.path(table))
    writer = (
        build_file_stream_reader(raw.spark, FILES_PER_BATCH).text(folder).writeStream
    )
    writer = writer.foreachBatch(
        lambda df, batch_id: _ingest_lines(
            df, raw, table, f"{state_path}/tally/{batch_id}"
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{state_path}/checkpoint"
    ).awaitTermination()

    batch_paths = map(
        dirname, folders.glob_paths(raw.spark, state_path, "tally/*/_SUCCESS")
    )
    counts = raw.spark.read.schema(
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    ).parquet(*batch_paths)
    totals = counts.agg(
        F.lit(table).alias("source"),
        *[or_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
    )
    return totals.withColumn(
        "entries", F.when(F.lit(table in ENTRY_ARRAYS), F.col("entries"))
    )


def _ingest_lines(
    lines: DataFrame, raw: RawTables, table: str, counts_path: str
) -> None:
    """Ingest a micro-batch. Counts are written before responses so a replay doesn't count them as duplicates."""
    spark = raw.spark
    parsed_df = lines.select(
        "value", parse_json_object("value", RESPONSE_TABLES[table]).alias("response")
    )
    malformed_line = F.when(F.isnull("response.response_id"), F.col("value")).alias(
        "line"
    )
    parsed_df = materialize(parsed_df.select("response.*", malformed_line), table)
    # Count entries before deduplicating so that computing the counts doesn't shuffle response bodies.
    entry_count = (
        array_size_or_zero(f"body.{ENTRY_ARRAYS[table]}")
        if table in ENTRY_ARRAYS
        else F.lit(0)
    )
    responses = (
        parsed_df.filter(F.isnotnull("response_id"))
        .drop("line")
        .withColumn("entries", entry_count)
    )
    new_responses = _exclude_existing_rows(
        spark, raw.path(table), _deduplicate_responses(responses), "response_id"
    )
    if not folders.exists(spark, f"{counts_path}/_SUCCESS"):
        _compute_ingest_counts(parsed_df, new_responses).write.parquet(
            counts_path, mode="append"
        )

    def write_responses() -> None:
        """Write each outcome separately, since a partitioned write would sort the response bodies."""
        is_accepted = succeeded().eqNullSafe(True)
        for outcome, condition in (("accepted", is_accepted), ("failed", ~is_accepted)):
            writer = new_responses.filter(condition).drop("entries").write
            writer.parquet(
                f"{raw.path(table)}/outcome={outcome}",
                mode="append",
                compression="zstd",
            )

    def write_malformed_lines() -> None:
        path = f"{raw.folder}/malformed/{table}"
        _exclude_existing_rows(
            spark, path, parsed_df.select("line").dropna().distinct(), "line"
        ).write.parquet(path, mode="append")

    run_concurrently(spark, write_responses, write_malformed_lines)


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the earliest response per ID. As long as duplicate IDs are few, only their bodies are shuffled."""
    key = ["response_id"]
    duplicate_ids = materialize(
        responses.groupBy(*key).count().filter("count > 1").select(*key), "repeated"
    )
    earliest_responses = earliest(
        lookup(responses, duplicate_ids, key, "left_semi"), key, ["pulled_at"]
    )
    return lookup(responses, duplicate_ids, key, "left_anti").unionByName(
        earliest_responses
    )


def _exclude_existing_rows(
    spark: SparkSession, path: str, df: DataFrame, key: str
) -> DataFrame:
    """Drop rows whose key exists at ``path``. IDs are assigned on receipt, so a range filter skips older files."""
    if not folders.exists(spark, path):
        return df
    in_range = F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
    return df.join(
        spark.read.schema(df.select(key).schema).parquet(path).filter(in_range),
        key,
        "left_anti",
    )


def _compute_ingest_counts(parsed_df: DataFrame, new_responses: DataFrame) -> DataFrame:
    line_counts = parsed_df.agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("response_id")).alias("malformed"),
    )
    response_counts = new_responses.agg(
        F.count("*").alias("new"),
        F.count_if(succeeded()).alias("accepted"),
        F.sum(F.when(succeeded(), F.col("entries"))).alias("entries"),
    )
    counts = line_counts.unionByName(response_counts, allowMissingColumns=True)
    derived_columns = {
        "repeated": F.expr("lines - malformed - new"),
        "failed": F.expr("new - accepted"),
    }
    return (
        counts.agg(*sum_aggregates(*counts.columns))
        .withColumns(derived_columns)
        .select(*_COUNT_COLUMNS)
    )
