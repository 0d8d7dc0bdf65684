"""Joins on skewed or nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of ``df`` to ``lookup_df`` that lets adaptive query execution (AQE) split skewed keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark splits a skewed join only if
    both sides read directly from a shuffle and no downstream operator relies on the join's partitioning. A
    plain join to a per-account aggregate, or one followed by a group-by that includes the account,
    does not qualify and leaves the largest account in a single task. Null-safe equality partitions on derived
    expressions, which upstream and downstream operators don't share. A small side is still broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
