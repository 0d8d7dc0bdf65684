"""Build the account, audience and campaign dimensions from paginated API responses.

Audience and campaign ids are row numbers over the full extract, so they are only valid within one extract:
a new campaign shifts all subsequent ids. Tables that use them are therefore overwritten together, never merged.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import month_start, parse_instant, written_date
from reachmart.functions.text import is_non_empty, first_filled
from reachmart.operators.numbering import add_row_numbers
from reachmart.operators.picking import get_latest_records
from reachmart.sources.raw import (
    RESPONSE_VERSION,
    RawTables,
    project_array_fields,
    succeeded,
)
from reachmart.warehouse.tables import CAMPAIGN_DIM

ENTRY_ORDER = ("user_id", "page_offset", "position")

_CAMPAIGN_FIELDS = {
    "id": "id",
    "status": "status",
    "sent": "send_time",
    "mailchimp_list_id": "recipients.list_id",
}
_CAMPAIGN_TEXT_FIELDS = {
    "title": "settings.title",
    "campaign_title": "campaign_title",
    "campaign_type": "type",
    "subject_line": "settings.subject_line",
    "from_name": "settings.from_name",
    "reply_to": "settings.reply_to",
    "archive_url": "archive_url",
}


def user_dim(raw: RawTables) -> DataFrame:
    """Return every requested account with its latest name and email address, defaulting to empty strings."""
    version = F.when(succeeded(), F.struct(*RESPONSE_VERSION))
    accounts = (
        raw.read("mail_accounts")
        .groupBy("user_id")
        .agg(F.max_by("body", version).alias("body"))
    )
    return accounts.select(
        "user_id",
        F.coalesce("body.account_name", F.lit("")).alias("user_name"),
        F.coalesce("body.email", F.lit("")).alias("user_email"),
    )


def read_paged_entries(
    raw: RawTables, table: str, array_field: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the latest successful response per account and page into entries with a zero-based ``position``."""
    entries = project_array_fields(f"body.{array_field}", fields).alias("entries")
    responses = raw.successes(table).select(
        "user_id", "page_offset", *RESPONSE_VERSION, entries
    )
    pages = get_latest_records(responses, ["user_id", "page_offset"], RESPONSE_VERSION)
    exploded = pages.select(
        "user_id",
        "page_offset",
        "response_id",
        F.posexplode("entries").alias("position", "entry"),
    )
    return exploded.select(*ENTRY_ORDER, "response_id", "entry.*")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop entries without an id and keep the last occurrence of each id per account."""
    return get_latest_records(
        entries.filter(is_non_empty("id")),
        ["id", "user_id"],
        ["page_offset", "position"],
    )


def read_list_entries(raw: RawTables) -> DataFrame:
    return read_paged_entries(
        raw,
        "mail_list_pages",
        "lists",
        {"id": "id", "name": "name", "created": "date_created"},
    )


def audience_dim(raw: RawTables) -> DataFrame:
    return to_audiences(build_lists_with_ids(raw))


def build_lists_with_ids(raw: RawTables) -> DataFrame:
    """Materialize list entries with an ``audience_id``. Ids are assigned before deduplication, which leaves gaps."""
    return add_row_numbers(read_list_entries(raw), ENTRY_ORDER, "audience_id")


def to_audiences(lists: DataFrame) -> DataFrame:
    """Return one row per account and list from the output of ``build_lists_with_ids``."""
    return deduplicate_entries(lists).select(
        "audience_id",
        "user_id",
        F.col("id").alias("mailchimp_list_id"),
        F.col("name").alias("audience_name"),
        parse_instant("created").alias("created_at"),
    )


def audience_keys(lists: DataFrame) -> DataFrame:
    """Return the natural keys of ``audience_dim`` from list entries, avoiding the cost of assigning surrogate ids."""
    return deduplicate_entries(lists).select(
        "user_id", F.col("id").alias("mailchimp_list_id")
    )


def campaign_entries(raw: RawTables, with_text: bool = False) -> DataFrame:
    """Read all campaign entries. ``send_time`` is an instant, while the month uses the sender's local date."""
    fields = _CAMPAIGN_FIELDS | _CAMPAIGN_TEXT_FIELDS if with_text else _CAMPAIGN_FIELDS
    derived_columns = {
        "send_time": parse_instant("sent"),
        "month_start_date": month_start(written_date("sent")),
    }
    if with_text:
        derived_columns["campaign_name"] = first_filled("title", "campaign_title")
    entries = read_paged_entries(raw, "mail_campaign_pages", "campaigns", fields)
    return entries.withColumns(derived_columns).drop("sent", "title", "campaign_title")


def is_sent() -> Column:
    return F.col("status") == "sent"


def is_sent_since(cutoff: datetime) -> Column:
    return is_sent() & (F.col("send_time") >= cutoff)


def read_sent_campaigns(
    raw: RawTables, cutoff: datetime, numbered: bool = True, with_text: bool = False
) -> DataFrame:
    return to_sent_campaigns(campaign_entries(raw, with_text), cutoff, numbered)


def to_sent_campaigns(
    entries: DataFrame, cutoff: datetime, numbered: bool = True
) -> DataFrame:
    """Return one row per campaign sent since the cutoff, with its month, list and, if ``numbered``, ``campaign_id``."""
    entries = entries.filter(is_sent_since(cutoff))
    if numbered:
        entries = add_row_numbers(entries, ENTRY_ORDER, "campaign_id")
    return deduplicate_entries(entries).withColumnRenamed("id", "mailchimp_campaign_id")


def campaign_dim(campaigns: DataFrame) -> DataFrame:
    """Select the dimension columns from ``read_sent_campaigns`` output, which must include ids and text fields."""
    return campaigns.select(*CAMPAIGN_DIM.schema.names)
