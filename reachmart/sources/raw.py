"""Readers for the raw tables that every job uses as input."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reachmart.sources.schemas import RAW_TABLES

HTTP_OK = 200

# Versions are ordered by pull time. IDs are assigned on receipt and only break ties.
RESPONSE_VERSION = ("pulled_at", "response_id")
RECORD_VERSION = ("pulled_at", "record_id")


def succeeded() -> Column:
    return F.col("http_status") == HTTP_OK


def project_array_fields(array_column: str, field_paths: Mapping[str, str]) -> Column:
    """Project an array of nested structs to flat structs using a ``{name: path}`` mapping.

    Spark reads entire structs when more than one field of an exploded array is used. Projecting the
    fields first lets the scan prune the other nested columns.
    """
    return F.arrays_zip(
        *[
            F.col(f"{array_column}.{path}").alias(name)
            for name, path in field_paths.items()
        ]
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a recursive file reader. Overrides ``maxFileAge``, which would skip files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the raw table's schema."""
    return spark.read.schema(RAW_TABLES[table]).parquet()


def repartition_if_few_splits(
    df: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` evenly if ``scan_df`` (default: ``df``) has fewer input splits than there are cores.

    Response bodies compress so well that even a small input is slow to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan_df is None else scan_df).select().rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df


@dataclass(frozen=True)
class RawTables:
    """A folder with one ``<table>.parquet`` per raw table. Pull-time filters apply to all tables, or ``only`` one."""

    spark: SparkSession
    folder: str
    pulled_from: datetime | None = None
    pulled_before: datetime | None = None
    only: str | None = None
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def with_rows(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, stand_ins={**self.stand_ins, **overrides})

    def read(self, table: str) -> DataFrame:
        if table in self.stand_ins:
            return self.stand_ins[table]
        df = self.spark.read.schema(RAW_TABLES[table]).parquet(
            self.path(table), recursiveFileLookup=True
        )
        if self.only not in (None, table):
            return df
        if self.pulled_from:
            df = df.filter(F.col("pulled_at") >= self.pulled_from)
        if self.pulled_before:
            df = df.filter(F.col("pulled_at") < self.pulled_before)
        return df

    def successes(self, table: str) -> DataFrame:
        return self.read(table).filter(succeeded())

    def split_at(
        self, cutoff: datetime, only: str | None = None
    ) -> tuple[RawTables, RawTables]:
        """Split into rows pulled before ``cutoff`` and rows pulled at or after it."""
        return replace(self, pulled_before=cutoff, only=only), replace(
            self, pulled_from=cutoff, only=only
        )
