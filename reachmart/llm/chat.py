"""Format conversations for fine-tuning, with a loss mask that covers exactly the assistant's messages.

Each conversation is rendered in full and encoded once. The byte spans of the turns to train on are then mapped to
tokens by binary search over the token offsets. Control tokens delimit every message, so no token crosses a span
boundary, and ``<|`` inside a message is escaped to prevent control token injection.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.llm.bpe import BATCH_BYTES, ID_TYPE, shared_tokenizer
from reachmart.llm.frames import batch_by_weight, map_records, stored, to_utf8_bytes
from reachmart.operators.joins import lookup
from reachmart.operators.numbering import add_group_row_numbers

CONTROL_TOKENS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_START, _SEPARATOR, _END = (token.encode() for token in CONTROL_TOKENS)
_TURN_PATTERN = re.compile(
    b"(.*?)".join(map(re.escape, (_START, _SEPARATOR, _END + b"\n"))), re.DOTALL
)
_CONTROL_PREFIX_PATTERN = re.compile(rb"<(?=\\*+\|)")
_ESCAPED_CONTROL_PREFIX_PATTERN = re.compile(rb"<\\(?=\\*+\|)")


def escape(text: bytes) -> bytes:
    """Escape every ``<|`` by inserting a backslash. Already escaped sequences get an additional one."""
    return _CONTROL_PREFIX_PATTERN.sub(rb"<\\", text)


def unescape(text: bytes) -> bytes:
    return _ESCAPED_CONTROL_PREFIX_PATTERN.sub(b"<", text)


def render(
    turns: Iterable[tuple[bytes, bytes]], trained_roles: Sequence[bytes]
) -> tuple[bytes, np.ndarray]:
    """Render (role, text) turns, returning the formatted text and sorted byte spans of ``trained_roles`` messages."""
    formatted, spans = bytearray(), []
    for role, text in turns:
        formatted += _START + escape(role) + _SEPARATOR
        start = len(formatted)
        formatted += escape(text)
        if role in trained_roles and text:
            spans.append((start, len(formatted)))
        formatted += _END + b"\n"
    return bytes(formatted), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Parse text produced by ``render`` back into (role, text) turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask with 1 for each token overlapping a span. Token i covers bytes ``offsets[i]:offsets[i + 1]``."""
    mask = np.zeros(len(offsets) - 1, np.uint8)
    starts = offsets.searchsorted(spans[:, 0], "right") - 1
    ends = offsets.searchsorted(spans[:, 1], "left")
    for start, end in zip(starts, ends, strict=True):
        mask[start:end] = 1
    return mask


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``n_turns``, ``formatted``, packed ``token_ids`` and ``loss_mask`` (one byte per token) per ``conv_id``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and then text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one conversation. Other
    columns are ignored; empty input gives empty output. The tokenizer must be lossless; any missing control tokens
    are added to it.

    A conversation larger than ``part_bytes``, far beyond any model's context window, is split at turn boundaries
    into ``n_parts`` rows for parallel processing. Concatenating them in ``part`` order gives the full conversation's
    text, ids and mask.
    """
    get_tokenizer = shared_tokenizer(
        turns_df.sparkSession, tokenizer_path, CONTROL_TOKENS
    )
    roles = [role.encode() for role in trained_roles]
    keys = ["conv_id", "part", "n_parts"]

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        parts = (
            (part_key, [row[3:] for row in group])
            for part_key, group in groupby(rows, itemgetter(0, 1, 2))
        )
        rendered = (
            (*part_key, len(turns), *render(turns, roles)) for part_key, turns in parts
        )
        for batch in batch_by_weight(rendered, lambda part: len(part[-2]), BATCH_BYTES):
            for (*metadata, text, spans), ids in zip(
                batch, get_tokenizer().encode([part[-2] for part in batch]), strict=True
            ):
                yield *metadata, text, ids, loss_mask(
                    get_tokenizer().offsets(ids), spans
                ).tobytes()

    text_cols = [
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("role", "text")
    ]
    utf8_df = turns_df.select("conv_id", "turn", *text_cols).withColumns(
        {name: to_utf8_bytes(name) for name in ("role", "text")}
    )
    sorted_df = (
        _assign_parts(utf8_df, part_bytes)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *_turn_order())
    )
    fields_ddl = "part long, n_parts long, n_turns long, formatted string, token_ids binary, loss_mask binary"
    return map_records(
        sorted_df.select(*keys, "role", "text"),
        format_partition,
        f"conv_id {_id_type(turns_df)}, {fields_ddl}",
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. Turns in large conversations are numbered by a range-partitioned sort."""
    size = F.sum(F.length("role") + F.length("text") + len(_START + _SEPARATOR + _END))
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.count("*").alias("turns"), size.alias("size")
    )
    turns_per_part = F.greatest(
        F.floor(F.col("turns") / F.col("size") * part_bytes), F.lit(1)
    )
    large_df = stored(
        sizes_df.filter(F.col("size") > part_bytes).withColumn(
            "per_part", turns_per_part
        ),
        "large-conversations",
    )
    unsplit_df = turns_df.withColumns({"part": F.lit(0), "n_parts": F.lit(1)})
    if large_df.isEmpty():
        return unsplit_df
    numbered_df = add_group_row_numbers(
        lookup(turns_df, large_df, ["conv_id"]), ["conv_id"], _turn_order(), "place"
    )
    split_df = numbered_df.selectExpr(
        *turns_df.columns,
        "(place - 1) div per_part AS part",
        "ceil(turns / per_part) AS n_parts",
    )
    return lookup(unsplit_df, large_df, ["conv_id"], "left_anti").unionByName(split_df)


def compute_audit_digests(
    conversations_df: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Compute digests of the model input from token ids and masks alone, to audit a dataset against its source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the loss mask; and ``formatted_chars``.
    Parts are decoded before the shuffle. SHA-256 can't be parallelized, so the text of a multi-part conversation
    is then streamed through a single task.
    """
    get_tokenizer = shared_tokenizer(
        conversations_df.sparkSession, tokenizer_path, CONTROL_TOKENS
    )

    def decode_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, n_parts, ids, mask in rows:
            offsets = (
                np.flatnonzero(np.diff(np.frombuffer(b"\0" + mask + b"\0", np.uint8)))
                * ID_TYPE.itemsize
            )
            text, *loss_texts = get_tokenizer().decode(
                [ids, *(ids[start:end] for start, end in offsets.reshape(-1, 2))]
            )
            turns, loss_text = parse(text), b"".join(map(unescape, loss_texts))
            payloads = [b"".join(b"%s\n%s\n" % turn for turn in turns), loss_text]
            if n_parts == 1:
                payloads = [hashlib.sha256(payload).digest() for payload in payloads]
            yield conv_id, part, n_parts, [
                len(turns),
                len(loss_text.decode()),
                len(text.decode()),
            ], *payloads

    def aggregate_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, n_parts), parts in groupby(rows, itemgetter(0, 2)):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            totals = np.zeros(4, np.int64)
            for *_, counts, turns_payload, loss_payload in parts:
                turns_hasher.update(turns_payload)
                loss_hasher.update(loss_payload)
                totals += [1, *counts]
            n_parts_found, n_turns, loss_chars, formatted_chars = totals.tolist()
            if n_parts_found != n_parts:
                raise ValueError(
                    f"conversation {conv_id} has {n_parts_found} of its {n_parts} parts"
                )
            if n_parts > 1:
                turns_payload = turns_hasher.digest()
                loss_payload = loss_hasher.digest()
            yield conv_id, n_turns, turns_payload.hex(), loss_chars, loss_payload.hex(), formatted_chars

    parts_df = conversations_df.select(
        "conv_id", "part", "n_parts", "token_ids", "loss_mask"
    )
    key_ddl = f"conv_id {_id_type(parts_df)}"
    payload_ddl = "counts array<long>, turns binary, loss binary"
    parts_df = map_records(
        parts_df, decode_parts, f"{key_ddl}, part long, n_parts long, {payload_ddl}"
    ).repartition("conv_id")
    fields_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_records(
        parts_df.sortWithinPartitions("conv_id", "part"),
        aggregate_digests,
        f"{key_ddl}, {fields_ddl}",
    )


def _id_type(df: DataFrame) -> str:
    return df.select("conv_id").dtypes[0][1]
