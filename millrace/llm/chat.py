"""Format conversations for training, with turn spans and loss spans.

Rendering every prefix is quadratic in the number of turns, and models have a limited context length. Conversations
with more than `max_turns` turns are therefore split into parts: separate examples rendered by different tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.chat_templates import INSTRUCT, ChatTemplate, Message, parse_instruct
from millrace.llm.columns import text_or_empty
from millrace.llm.frames import join_materialized, numbered, read_corpus_table
from millrace.storage.folders import materialize

_ROWS_PER_BATCH = 256

_PARTS_SCHEMA = """
    part long, formatted string,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_spans array<struct<start: int, end: int>>, rewritten_by int
"""
_DIGESTS_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_parts long, rewrites_history boolean
"""


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk


def _batches(
    rows: Iterator[tuple], arrow_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))
        for chunk in _batched(rows, _ROWS_PER_BATCH)
    )


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Render one row per `conv_id` and `part`, with the `formatted` text, `turns`, `loss_spans` and `rewritten_by`.

    The input must have `conv_id`, `turn`, `role` and `text` columns. Loss spans cover the escaped text of `loss_roles`
    turns, excluding markers; see `RenderedConversation` for the other fields. Parts are numbered from 0, and every
    part except a conversation's last has `max_turns` turns.

    Null roles and texts become empty strings, and text is never truncated. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form a single
    conversation. Empty input produces empty output.
    """
    schema = _schema_with_conv_id(turns, _PARTS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def render(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
            messages = [Message(row["role"], row["text"]) for row in group]
            formatted, spans, rewritten_by = template.render_and_locate(messages)
            loss_spans = [
                span
                for span in spans
                if span.role in loss_roles and span.text_start is not None
            ]
            yield conv_id, part, formatted, spans, [
                (span.text_start, span.text_end) for span in loss_spans
            ], rewritten_by

    non_null_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    keyed = turns.select(struct("conv_id").alias("key"), "turn", *non_null_cols)
    sort_cols = asc_nulls_last("turn"), "role", "text"
    long_conv_keys = materialize(
        keyed.groupBy("key").count().where(col("count") > max_turns).select("key")
    )
    short_convs = join_materialized(
        keyed, long_conv_keys, ["key"], "left_anti"
    ).withColumn("place", lit(0))
    long_convs = numbered(
        join_materialized(keyed, long_conv_keys, ["key"], "left_semi"),
        "key",
        sort_cols,
        "place",
    )
    part = call_function("div", col("place"), lit(max_turns)).alias("part")
    turns_with_part = short_convs.unionByName(long_convs).select(
        "key.conv_id", part, "turn", "role", "text"
    )
    ordered = turns_with_part.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_cols
    )
    return ordered.mapInArrow(
        lambda batches: _batches(render(_rows(batches)), arrow_type), schema
    )


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's `INSTRUCT` output, for comparison with the input.

    `turns_sha256` hashes the role and text of each turn as parsed from the markers, each followed by a newline.
    `loss_sha256` hashes the unescaped text in the loss spans. Hashing is order-dependent, so a conversation's parts
    are streamed through a single task, which holds only a few in memory at a time.
    """
    schema = _schema_with_conv_id(parts, _DIGESTS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            rewrites_history = False
            n_turns = loss_chars = formatted_chars = n_parts = 0
            for part in group:
                formatted, spans = part["formatted"], part["loss_spans"]
                messages = parse_instruct(formatted)
                loss_text = "".join(
                    INSTRUCT.unescape(formatted[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in messages).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(messages)
                loss_chars += len(loss_text)
                formatted_chars += len(formatted)
                n_parts += 1
                rewrites_history |= part["rewritten_by"] is not None
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_parts, rewrites_history

    ordered = (
        parts.drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(
        lambda batches: _batches(compute_digests(_rows(batches)), arrow_type), schema
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with the instruction template, including turn spans and loss spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))
