"""String helpers for raw platform data: possibly empty ids, tag lists, boolean flags and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that parse as true after trimming and lowercasing.
TRUE_VALUES = ("1", "true", "t", "yes", "y")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "_unreadable",
}


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def first_filled(preferred: Column | str, fallback: Column | str) -> Column:
    return F.coalesce(empty_as_null(preferred), fallback)


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean flag: true for any of ``TRUE_VALUES``, false for other strings, null for null."""
    return F.lower(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")).isin(*TRUE_VALUES)


def join_tags(tags: Column | str) -> Column:
    """Join the non-null tags with commas; null if there are none."""
    non_null_tags = F.array_compact(tags)
    return F.when(F.size(non_null_tags) > 0, F.array_join(non_null_tags, ","))


def split_tags(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, lowercase tags."""
    tags = F.transform(F.split(text, ","), lambda tag: F.lower(F.trim(tag)))
    return F.array_remove(F.array_distinct(tags), "")


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Return a generator expression with one struct per row: the parsed JSON object, or null for other input.

    ``fields_ddl`` is a DDL field list. Spark's parser stops after the first value and returns partial
    results on error, so it would accept truncated input and trailing garbage. Parsing the text as the
    first element of an array that ends in a sentinel rejects both. Using a generator also prevents the
    optimizer from repeating the parse in every filter on the result.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"_last":true}]'))
    schema = f"array<struct<{fields_ddl}, _last boolean, _unreadable string>>"

    def extract_valid_object(values: Column) -> Column:
        record = F.get(values, 0)
        sentinel = F.get(values, 1)
        is_valid = (
            (F.size(values) == 2) & sentinel["_last"] & record["_unreadable"].isNull()
        )
        return F.when(is_valid, record.dropFields("_last", "_unreadable"))

    return F.explode(
        F.transform(
            F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
            extract_valid_object,
        )
    )
