"""Formatting conversations with text, images, audio and documents for fine-tuning."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.functions.columns import ColumnOrName, as_column
from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.batches import SLICE_BYTES, share
from salesmart.llm.chat_parts import PART_SCHEMA, parse_parts
from salesmart.llm.chat_template import TokenCosts, Transcript, parse_turns, unescape
from salesmart.llm.tokenization import Encoder

_SEGMENT_SCHEMA = (
    "first_turn long, continuation int, n_turns long, text string, n_tokens long,"
    " loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<type: string, uri: string, start: long, end: long, tokens: long>>"
)
_SUMMARY_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long, n_attachments long"
)
_ROWS_PER_BATCH = 1_000


def text_parts(text: ColumnOrName) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(F.struct(F.lit("text").alias("type"), as_column(text).alias("text")))


def format_conversations(
    turns: DataFrame,
    encoder: Encoder,
    costs: TokenCosts = TokenCosts(),
    segment_turns: int = 4_096,
    segment_chars: int = 2**22,
) -> DataFrame:
    """Apply the chat template to rows of ``(conv_id, turn, role, parts)``.

    ``parts`` is an array of structs with any of the fields of ``PART_SCHEMA``. The result has the
    ``text``, its ``loss_spans``, its ``attachments`` in placeholder order, and ``n_tokens``, which
    counts text tokens, one token per turn marker, and the tokens that placeholders expand to.

    Each conversation produces one row unless it is too long for one task. A new segment starts
    every ``segment_turns`` turn numbers, and after the turn that reaches ``segment_chars``. Sort by
    ``first_turn`` and ``continuation`` to restore the segment order.

    Duplicate rows are kept as separate turns. Null turn numbers sort last, and ties are broken by
    role, then by parts. A null role or text is treated as empty. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    schema = _schema_with_conv_id(turns, _SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    shared_encoder = share(turns.sparkSession, encoder)

    def iter_segments(rows: Iterable[dict]) -> Iterator[tuple[dict, Transcript]]:
        for (conv_id, _), block in groupby(rows, itemgetter("conv_id", "block")):
            for index, first_row in enumerate(block):
                transcript = Transcript(costs)
                for row in chain([first_row], block):
                    transcript.add_turn(row["role"] or "", parse_parts(row["parts"]))
                    if transcript.length >= segment_chars:
                        break
                key = dict(
                    conv_id=conv_id, first_turn=first_row["turn"], continuation=index
                )
                yield key, transcript

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_size(
            iter_segments(_iter_rows(batches)),
            lambda segment: segment[1].length,
            SLICE_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(
                _build_segment_rows(chunk, shared_encoder.value), arrow_schema
            )

    typed_turns = turns.select("conv_id", "turn", "role", "parts")
    typed_turns = typed_turns.to(
        _schema_with_conv_id(
            turns, f"turn long, role string, parts array<{PART_SCHEMA}>"
        )
    )
    return (
        typed_turns.withColumn("block", F.expr(f"turn DIV {segment_turns:d}"))
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "turn", "role", "parts")
        .mapInArrow(format_partition, schema)
    )


def summarize_conversations(segments: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that nothing was lost or injected.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    order-dependent, so a conversation's segments are streamed through one task in small batches.
    """
    schema = _schema_with_conv_id(segments, _SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        summaries = (
            {"conv_id": conv_id, **_summarize_segments(rows)}
            for conv_id, rows in conversations
        )
        for chunk in _batch_by_size(summaries, lambda _: 1, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sort_keys = "conv_id", F.asc_nulls_last("first_turn"), "continuation"
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return sorted_segments.mapInArrow(summarize_partition, schema)


def _build_segment_rows(
    segments: list[tuple[dict, Transcript]], encoder: Encoder
) -> list[dict]:
    texts = pa.array(
        [text for _, transcript in segments for text in transcript.texts],
        pa.large_string(),
    )
    offsets = lengths_to_offsets(
        np.array([len(transcript.texts) for _, transcript in segments])
    )
    return [
        {
            **key,
            "n_turns": transcript.turns,
            "text": str(transcript),
            "n_tokens": n_text_tokens
            + transcript.marks
            + sum(a["tokens"] for a in transcript.attachments),
            "loss_spans": transcript.loss_spans,
            "attachments": transcript.attachments,
        }
        for (key, transcript), n_text_tokens in zip(
            segments, encoder.encode(texts).merge(offsets).lengths
        )
    ]


def _summarize_segments(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict(
        n_turns=0, loss_chars=0, formatted_chars=0, n_tokens=0, n_attachments=0
    )
    for segment in segments:
        formatted = segment["text"]
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(formatted)
        counts["n_tokens"] += segment["n_tokens"]
        counts["n_attachments"] += len(segment["attachments"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _schema_with_conv_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields_ddl}"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
