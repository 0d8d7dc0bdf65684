"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.landed import make_df

SYLLABLES = {
    "aa": "th he in er an re on ed ing ly".split(),
    "bb": "sch ein ung ö ü keit ber tz ach ß".split(),
    "cc": "ла ко ми ст ов ен ра ни то жи".split(),
}

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "key _key _record _place _tie _found data copies fingerprint component_id Score lang_pred _score _language "
    "secrets _redacted tokens draw _draw _quota _epoch epoch blocks token_ids n_tokens decoded shard kept "
    "removed_spans n_words failure_bits id vector part formatted dotted.name"
).split()


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "İstanbul ΟΔΟΣ é 中文 😀 \x00\x1c\x85\xa0  it's 12½ <|endoftext|>"),
    (9006, "x" * 30_000),
    (9007, prose(7, 40_000)),
    (9008, prose(8, 60)),
    (9008, prose(8, 60)),
    (9008, prose(9, 60)),
    (None, prose(10, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("extra"), F.lit(name)) for name in CLASHING_NAMES}
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that column names are unique and extra columns are unchanged, except for ``replaced_columns``."""
    row = result_df.first().asDict()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    for name in CLASHING_NAMES:
        assert (row.get(name) == {"extra": name}) == (
            name.lower() not in replaced_columns
        )
