"""Factories for raw table rows. All accounts, IDs, text and errors are synthetic test data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmart.sources.schemas import RAW_TABLES

CORE = [
    "day",
    "views",
    "estimatedMinutesWatched",
    "averageViewDuration",
    "averageViewPercentage",
]

_id_counter = count(1)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(RAW_TABLES[table]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table in RAW_TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text if "T" in text else f"{text}T00:00Z")


def response(body, pulled: str = "2025-04-01", status: int = 200, **envelope) -> dict:
    metadata = {
        "response_id": next(_id_counter),
        "pulled_at": at(pulled),
        "http_status": status,
    }
    return metadata | {"user_id": 1, "body": body} | envelope


def make_record(day: str | None, pulled: str = "2025-04-01", **columns) -> dict:
    metric_date = day and date.fromisoformat(day)
    return {
        "record_id": next(_id_counter),
        "pulled_at": at(pulled),
        "user_id": 1,
        "metric_date": metric_date,
    } | columns


def channel(channel_id: str = "ch", lookup: str = "mine", **envelope) -> dict:
    item = {
        "id": channel_id,
        "contentDetails": {"relatedPlaylists": {"uploads": f"uploads-{channel_id}"}},
    }
    return response({"items": [item]}, lookup=lookup, **envelope)


def make_playlist_page(
    video_ids: list,
    channel_id: str = "ch",
    page_no: int = 0,
    next_token=None,
    **envelope,
) -> dict:
    body = {
        "items": [{"contentDetails": {"videoId": video_id}} for video_id in video_ids],
        "nextPageToken": next_token,
    }
    return response(
        body, playlist_id=f"uploads-{channel_id}", page_no=page_no, **envelope
    )


def video(
    video_id: str,
    published_at: str | None = "2025-01-01",
    duration: str | None = "PT5M",
    **snippet,
) -> dict:
    return {
        "id": video_id,
        "snippet": {"publishedAt": published_at, **snippet},
        "contentDetails": {"duration": duration},
    }


def make_catalogue(**videos_by_channel: list[dict]) -> dict[str, list[dict]]:
    """Build the channel, playlist and video raw tables for the given channels and their videos."""
    return {
        "channel_responses": [channel(channel_id) for channel_id in videos_by_channel],
        "playlist_pages": [
            make_playlist_page([item["id"] for item in items], channel_id)
            for channel_id, items in videos_by_channel.items()
        ],
        "video_responses": [
            response({"items": items}, channel_id=channel_id)
            for channel_id, items in videos_by_channel.items()
        ],
    }


def report(
    rows: list | None,
    headers: list | None = CORE,
    next_token: str | None = None,
    **envelope,
) -> dict:
    """Build a report page. Defaults to the full January core report for video ``v``; override with ``envelope``."""
    request_defaults = {
        "request_id": next(_id_counter),
        "page_no": 0,
        "channel_id": "ch",
        "video_id": "v",
        "family": "core",
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 1, 31),
    }
    columns = headers and [{"name": name} for name in headers]
    body = {"columnHeaders": columns, "rows": rows, "nextPageToken": next_token}
    return response(body, **request_defaults | envelope)


def make_campaign(
    campaign_id: str | None,
    sent_at: str | None = "2025-01-10T00:00:00Z",
    to: str = "A",
    **fields,
) -> dict:
    return {
        "id": campaign_id,
        "status": "sent",
        "send_time": sent_at,
        "recipients": {"list_id": to},
    } | fields


# Columns that sources always populate, and edge-case strings to inject when fuzzing.
_NON_NULL_FIELDS = {
    *"response_id record_id pulled_at http_status user_id lookup playlist_id page_no channel_id request_id".split(),
    *"family start_date end_date page_offset list_id requested_id platform".split(),
}
_EDGE_CASE_NUMBERS = [" 7 ", "-3", "12.7", "1e11", "1e12", "5d", "NaN"]
_EDGE_CASE_TEXT = [
    "",
    " ",
    *_EDGE_CASE_NUMBERS,
    "2025-02-30",
    "2025-01-05",
    "a,B ,é",
    'x"\r\n\\',
]


def scrambled(
    folder: str, seed: int, mutation_rate: float = 0.03
) -> dict[str, list[dict]]:
    """Return fuzzed copies of the raw tables, with duplicate and re-ingested rows and null, swapped or corrupt values."""
    rng = random.Random(seed)
    values_by_path = defaultdict(list)

    def mutate(value, path: tuple):
        if isinstance(value, dict):
            value = {
                name: mutate(field_value, (*path, name))
                for name, field_value in value.items()
            }
        elif isinstance(value, list):
            value = [mutate(element, (*path, 0)) for element in value]
            value += [element for element in value if rng.random() < mutation_rate]
        values_by_path[path].append(value)
        if len(path) == 1 or rng.random() >= mutation_rate:
            return value
        choices = [rng.choice(values_by_path[path])]
        if len(path) > 2 or path[1] not in _NON_NULL_FIELDS:
            choices += (
                [None, rng.choice(_EDGE_CASE_TEXT)]
                if isinstance(value, str)
                else [None]
            )
            choices += [0, -value] if isinstance(value, int) else []
        return rng.choice(choices)

    tables = {}
    for table in RAW_TABLES:
        source_table = pq.read_table(f"{folder}/{table}.parquet")
        ingested_rows = [
            row
            for row in source_table.to_pylist()
            for _ in range(rng.choice((1, 1, 2)))
        ]
        rows = [
            mutate(row, (table,)) | {source_table.column_names[0]: row_id}
            for row_id, row in enumerate(ingested_rows)
        ]
        tables[table] = rows + rng.sample(rows, len(rows) // 10)
    return tables
