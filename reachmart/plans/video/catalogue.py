"""Flatten channel, uploads playlist and video API responses into dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.dates import duration_seconds, written_date
from reachmart.functions.numbers import parse_digits
from reachmart.functions.text import is_non_empty, first_filled, join_tags
from reachmart.operators.joins import lookup
from reachmart.operators.numbering import add_group_row_numbers
from reachmart.operators.picking import earliest, get_latest_records
from reachmart.sources.raw import (
    RESPONSE_VERSION,
    RawTables,
    project_array_fields,
    succeeded,
)

MAX_TITLE_LENGTH = 200

# Inclusive upper bounds on the duration of short and medium videos, in seconds.
SHORT_MAX_SECONDS = 59
MEDIUM_MAX_SECONDS = 600

LISTING_KEY = ("video_id", "channel_id")

# Position breaks ties within a response: the later document takes precedence.
DOCUMENT_VERSION = (*RESPONSE_VERSION, "position")


def _clean_title(title: Column) -> Column:
    return F.substring(F.coalesce(title, F.lit("")), 1, MAX_TITLE_LENGTH)


def _is_live(broadcast: Column, *stream_times: Column) -> Column:
    return F.coalesce(*stream_times).isNotNull() | F.coalesce(
        broadcast.isin("live", "upcoming"), F.lit(False)
    )


def _identity(member: Column) -> Column:
    return member


# Maps each video attribute to its transform and the paths of its source fields in the document.
_ATTRIBUTES: dict[str, tuple[Callable[..., Column], list[str]]] = {
    "title": (_clean_title, ["snippet.title"]),
    "description": (_identity, ["snippet.description"]),
    "publish_date": (written_date, ["snippet.publishedAt"]),
    "duration_seconds": (duration_seconds, ["contentDetails.duration"]),
    "tags": (join_tags, ["snippet.tags"]),
    "thumbnail_url": (_identity, ["snippet.thumbnails.high.url"]),
    "language": (
        first_filled,
        ["snippet.defaultLanguage", "snippet.defaultAudioLanguage"],
    ),
    "is_monetized": (lambda: F.lit(None).cast("boolean"), []),
    "category_id": (_identity, ["snippet.categoryId"]),
    "privacy_status": (_identity, ["status.privacyStatus"]),
    "is_live": (
        _is_live,
        [
            "snippet.liveBroadcastContent",
            "liveStreamingDetails.scheduledStartTime",
            "liveStreamingDetails.actualStartTime",
            "liveStreamingDetails.actualEndTime",
        ],
    ),
}
VIDEO_ATTRIBUTES = tuple(_ATTRIBUTES)


def first_item_field(path: str) -> Column:
    """Return the field at ``path`` from the first item in a channel response."""
    return F.get(F.col(f"body.items.{path}"), 0)


def _read_own_channel_responses(raw: RawTables) -> DataFrame:
    return raw.successes("channel_responses").filter(F.col("lookup") == "mine")


@cache
def _channel_columns() -> tuple[Column, ...]:
    return (
        first_item_field("id").alias("channel_id"),
        first_item_field("snippet.title").alias("channel_name"),
        F.lit(None).cast("string").alias("category"),
        written_date(first_item_field("snippet.publishedAt")).alias("created_at"),
        first_item_field("snippet.country").alias("country"),
        parse_digits(first_item_field("statistics.subscriberCount")).alias(
            "subscriber_count"
        ),
        parse_digits(first_item_field("statistics.videoCount")).alias("total_videos"),
        F.lit(None).cast("boolean").alias("is_verified"),
        first_item_field("snippet.customUrl").alias("custom_url"),
        first_item_field("snippet.description").alias("description"),
        first_item_field("brandingSettings.image.bannerExternalUrl").alias(
            "banner_url"
        ),
        first_item_field("contentDetails.relatedPlaylists.uploads").alias(
            "uploads_playlist_id"
        ),
    )


def channel_dim(raw: RawTables) -> DataFrame:
    """Return the latest record for each account's own channel. Hidden counts remain null."""
    documents_df = _read_own_channel_responses(raw).select(
        *_channel_columns(), "user_id", *RESPONSE_VERSION
    )
    return get_latest_records(
        documents_df.filter(is_non_empty("channel_id")),
        ["channel_id"],
        RESPONSE_VERSION,
    ).drop(*RESPONSE_VERSION)


def find_responses_without_channel(raw: RawTables) -> DataFrame:
    """Find successful own-channel lookups that returned no channel, usually because the wrong account was authorised."""
    missing_channel_df = _read_own_channel_responses(raw).filter(
        ~is_non_empty(first_item_field("id"))
    )
    return missing_channel_df.select("response_id", "pulled_at", "user_id").distinct()


def read_playlist_entries(raw: RawTables, channels_df: DataFrame) -> DataFrame:
    """Read each channel's uploads playlist entries from the latest pull of each page, indexed by ``page_no`` and ``slot``."""
    video_ids = F.col("body.items.contentDetails.videoId").alias("ids")
    pages_df = raw.successes("playlist_pages").select(
        "playlist_id", "page_no", video_ids, *RESPONSE_VERSION
    )
    channel_playlists_df = channels_df.select(
        "channel_id", F.col("uploads_playlist_id").alias("playlist_id")
    ).dropna()
    pages_df = lookup(
        get_latest_records(pages_df, ["playlist_id", "page_no"], RESPONSE_VERSION),
        channel_playlists_df,
        ["playlist_id"],
    )
    entries_df = pages_df.select(
        "channel_id",
        "playlist_id",
        "page_no",
        F.posexplode("ids").alias("slot", "video_id"),
    )
    return entries_df.filter(is_non_empty("video_id"))


def build_playlist_videos(raw: RawTables) -> DataFrame:
    order_cols = ["page_no", "slot"]
    first_entries_df = earliest(
        read_playlist_entries(raw, channel_dim(raw)), LISTING_KEY, order_cols
    )
    numbered_df = add_group_row_numbers(
        first_entries_df, ["channel_id"], order_cols, "position"
    )
    return numbered_df.select(
        "channel_id", "video_id", "playlist_id", "position", "page_no"
    )


def read_listed_videos(raw: RawTables) -> DataFrame:
    """Return the same (video, channel) pairs as ``build_playlist_videos`` without the cost of row numbering."""
    return read_playlist_entries(raw, channel_dim(raw)).select(*LISTING_KEY).distinct()


def extract_video_items(
    responses_df: DataFrame, field_paths: Mapping[str, str]
) -> DataFrame:
    """Extract each video document that has an ID, with its ``DOCUMENT_VERSION`` and the given ``{column: path}`` fields."""
    items_df = responses_df.filter(succeeded()).select(
        "channel_id",
        *RESPONSE_VERSION,
        F.posexplode(
            project_array_fields("body.items", {"video_id": "id", **field_paths})
        ).alias("position", "item"),
    )
    return items_df.select("channel_id", *DOCUMENT_VERSION, "item.*").filter(
        is_non_empty("video_id")
    )


def get_latest_video_documents(
    responses_df: DataFrame, field_paths: Mapping[str, str]
) -> DataFrame:
    """Return the latest ``extract_video_items`` row for each video and the channel it was crawled for."""
    return get_latest_records(
        extract_video_items(responses_df, field_paths), LISTING_KEY, DOCUMENT_VERSION
    )


def build_video_versions(
    responses_df: DataFrame, attributes: Sequence[str] = VIDEO_ATTRIBUTES
) -> DataFrame:
    """Convert the output of ``get_latest_video_documents`` to dimension rows."""
    columns_by_path = {
        path: path.replace(".", "_")
        for name in attributes
        for path in _ATTRIBUTES[name][1]
    }

    def derive_attribute(name: str) -> Column:
        transform, paths = _ATTRIBUTES[name]
        return transform(*[F.col(columns_by_path[path]) for path in paths]).alias(name)

    documents_df = get_latest_video_documents(
        responses_df, {column: path for path, column in columns_by_path.items()}
    )
    return documents_df.select(
        *LISTING_KEY, *map(derive_attribute, attributes), *DOCUMENT_VERSION
    )


def get_current_videos(
    versions_df: DataFrame, listed_videos_df: DataFrame
) -> DataFrame:
    """Return the latest version of each video across the channels that list it."""
    return get_latest_records(
        versions_df.join(listed_videos_df, list(LISTING_KEY)),
        ["video_id"],
        DOCUMENT_VERSION,
    ).drop(*DOCUMENT_VERSION)


def video_dim(
    raw: RawTables, attributes: Sequence[str] = VIDEO_ATTRIBUTES
) -> DataFrame:
    """Return one row per listed video, reading only the source fields needed for ``attributes``."""
    return get_current_videos(
        build_video_versions(raw.read("video_responses"), attributes),
        read_listed_videos(raw),
    )


def content_length(seconds: Column) -> Column:
    """Classify a duration as ``short``, ``medium`` or ``long``; null if the duration is unknown."""
    return (
        F.when(seconds <= SHORT_MAX_SECONDS, "short")
        .when(seconds <= MEDIUM_MAX_SECONDS, "medium")
        .when(seconds > MEDIUM_MAX_SECONDS, "long")
    )


def content_length_dim(spark: SparkSession) -> DataFrame:
    definitions = {
        "short": f"<= {SHORT_MAX_SECONDS} seconds",
        "medium": f"{SHORT_MAX_SECONDS + 1}–{MEDIUM_MAX_SECONDS} seconds",
        "long": f"> {MEDIUM_MAX_SECONDS} seconds",
    }
    definition_map = F.map_from_arrays(
        F.lit(list(definitions)), F.lit(list(definitions.values()))
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(definition_map).alias("content_length_category", "definition")
    )
