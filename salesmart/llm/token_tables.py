"""Count tokens and sum per-token values over texts, using lookup tables of any size."""

from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import coalesce_zero
from salesmart.llm.arrays import to_list_array, to_struct_array
from salesmart.llm.batches import map_slices, map_texts
from salesmart.llm.rows import with_row_id
from salesmart.llm.texts import Tokens
from salesmart.operators.joins import skew_safe_join

Tokenize = Callable[[pa.Array], Tokens]

_HEAD_TOKEN_BYTES = 32


class TokenTable(NamedTuple):
    """A tokenizer and its lookup table.

    ``rows`` has a unique ``token`` key, its frequency in ``uses``, and numeric value columns.
    """

    tokenize: Tokenize
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("token", "uses")]


def count_tokens(
    documents: DataFrame, tokenize: Tokenize, token_type: str
) -> DataFrame:
    """Return ``(token, uses)`` counts for ``text``, pre-aggregated in each task before the shuffle."""

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        vocabulary, codes = tokenize(texts)
        return pa.record_batch(
            [vocabulary, np.bincount(codes.values)], ["token", "uses"]
        )

    counts = map_slices(count_batch, documents, f"token {token_type}, uses long")
    return counts.groupBy("token").agg(F.sum("uses").alias("uses"))


def sum_token_values(
    documents: DataFrame, max_broadcast_tokens: int, **tables: TokenTable
) -> DataFrame:
    """Return each document's ``doc_id``, token count and sum of each value column over its tokens.

    Each token count column is named after its table. Tokens missing from a table add nothing to
    the sums. Up to ``max_broadcast_tokens`` short, frequent tokens per table are broadcast and
    summed map-side. Only the rest are joined, so the join has no hot keys and no text is shuffled.
    """
    lookups = {
        name: _collect_frequent_tokens(table, max_broadcast_tokens)
        for name, table in tables.items()
    }
    lookups = documents.sparkSession.sparkContext.broadcast(lookups)
    tokenizers = {name: table.tokenize for name, table in tables.items()}

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        local_lookups = lookups.value
        sums_by_table = {
            name: _sum_frequent_tokens(tokenize(texts), *local_lookups[name])
            for name, tokenize in tokenizers.items()
        }
        return to_struct_array(**sums_by_table)

    fields = ", ".join(
        f"{name}: {_partial_sum_schema(table)}" for name, table in tables.items()
    )
    sums_column = map_texts(compute_partial_sums, "text", f"struct<{fields}>").alias(
        "it"
    )
    partial_sums = with_row_id(
        documents.select("doc_id", sums_column).select("doc_id", "it.*"), "row"
    )

    joined, totals = partial_sums, []
    for name, table in tables.items():
        rare_tokens = skew_safe_join(
            partial_sums.select("row", F.inline(f"{name}.rare")), table.rows, "token"
        )
        rare_sums = (
            F.sum(F.col("times") * F.col(column)).alias(column)
            for column in table.values
        )
        joined = joined.join(rare_tokens.groupBy("row").agg(*rare_sums), "row", "left")
        totals.append(F.col(f"{name}.tokens").alias(name))
        for index, column in enumerate(table.values):
            totals.append(
                (F.col(f"{name}.sums")[index] + coalesce_zero(column)).alias(column)
            )
    return joined.select("doc_id", *totals)


def _collect_frequent_tokens(
    table: TokenTable, max_tokens: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the most frequent short tokens and their values to the driver.

    The cutoff on ``uses`` is the lowest power of two that selects at most ``max_tokens`` tokens.
    """
    is_short = F.octet_length(F.col("token").cast("string")) <= _HEAD_TOKEN_BYTES
    bucketed = table.rows.filter(is_short).withColumn("level", F.floor(F.log2("uses")))
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    top_levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_tokens
    ]
    frequent = (
        bucketed.filter(F.col("level").isin(top_levels))
        .select("token", *table.values)
        .toArrow()
    )
    values = np.array([frequent[name].to_numpy() for name in table.values], np.float64)
    return frequent["token"].combine_chunks(), np.pad(values, ((0, 0), (0, 1)))


def _partial_sum_schema(table: TokenTable) -> str:
    rare_type = f"struct<token: {table.rows.schema['token'].dataType.simpleString()}, times: long>"
    return f"struct<tokens: long, sums: array<double>, rare: array<{rare_type}>>"


def _sum_frequent_tokens(
    tokens: Tokens, frequent_tokens: pa.Array, values: np.ndarray
) -> pa.StructArray:
    vocabulary, codes = tokens
    # Build the hash table on the batch vocabulary, which is the smaller side.
    matches = (
        pc.index_in(frequent_tokens, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    lookup_indices = np.full(len(vocabulary) + 1, len(frequent_tokens))
    lookup_indices[matches] = np.arange(len(frequent_tokens))
    sums = np.stack(
        [codes.sums_of(column[lookup_indices]) for column in values], axis=1
    )
    rare_codes, counts = codes.keep(
        (lookup_indices == len(frequent_tokens))[codes.values]
    ).counted()
    rare_tokens = to_struct_array(
        token=vocabulary.take(rare_codes.values), times=counts
    )
    return to_struct_array(
        tokens=codes.lengths,
        sums=to_list_array(sums.ravel(), np.arange(len(sums) + 1) * len(values)),
        rare=to_list_array(rare_tokens, rare_codes.offsets),
    )
