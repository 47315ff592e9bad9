"""Packing tokenized documents into as few training sequences as possible."""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import bin_completion
from salesmart.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from salesmart.llm.batches import map_texts, share
from salesmart.llm.rows import with_row_id
from salesmart.llm.tokenization import Encoder

_ID_BYTES = 4


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one ``(doc_id, piece, start, length, ids)`` row per chunk.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields only that
    id. Only documents longer than ``capacity`` are split, into full chunks and a remainder.
    ``start`` is the chunk's token offset, and ``ids`` holds its tokens as little-endian unsigned
    32-bit integers. Duplicate rows are chunked separately; other columns are ignored.
    """
    shared_encoder = share(documents.sparkSession, encoder)

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = shared_encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * capacity
        )
        byte_offsets = np.append(starts, len(ids)).astype(np.int32) * _ID_BYTES
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return to_list_array(chunks, lengths_to_offsets(chunk_counts))

    chunked = documents.select(
        "doc_id",
        map_texts(encode_and_chunk, "text", "array<binary>", 2**22).alias("cuts"),
    )
    return chunked.select("doc_id", F.posexplode("cuts").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    shard_size: int = 20_000,
    steps_per_chunk: float = 20,
) -> DataFrame:
    """Pack chunks into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. A full chunk gets its
    own sequence. The rest are hash-partitioned into shards of about ``shard_size`` with similar
    length distributions, and each shard is packed by bin completion. Sharding leaves about one
    sequence per shard partly empty. ``steps_per_chunk`` only limits the search: once exhausted,
    the best packing found so far is used, and every chunk is still packed.
    """
    keyed = with_row_id(chunks.select(F.struct("*").alias("row"), "length"), "key")
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    is_partial = F.col("length") < capacity
    n_invalid, n_partial = keyed.agg(
        F.count_if(~is_valid), F.count_if(is_partial)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}.")

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, steps_per_chunk * max(len(shard), 1_000))

    assignments = (
        keyed.filter(is_partial)
        .select("key", "length")
        .groupBy(F.pmod(F.xxhash64("key"), max(ceil(n_partial / shard_size), 1)))
        .applyInArrow(pack_shard, "key long, sequence_id long, offset long")
    )
    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "key"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return (
        keyed.join(assignments, "key", "left").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and each chunk's start in ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(chunks)
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), offsets)


def _pack_shard(shard: pa.Table, capacity: int, max_steps: float) -> pa.Table:
    """Pack one shard, using the key of each sequence's first chunk as its id."""
    shard = shard.sort_by([("key", "descending")])
    lengths = shard["length"].to_pylist()
    keys_by_length = defaultdict(list)
    for key, length in zip(shard["key"].to_pylist(), lengths):
        keys_by_length[length].append(key)

    assignments = []
    for sequence in bin_completion.pack_bins(lengths, capacity, max_steps):
        sequence_id = keys_by_length[sequence[0]][-1]
        offset = 0
        for length in sequence:
            assignments.append((keys_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(
        list(np.array(assignments, np.int64).T), ["key", "sequence_id", "offset"]
    )
