"""Bloom-style predicates that filter out most non-matching rows before a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the bitmap at 8 MB. Saturation only increases the false positive rate.
MAX_WORDS = 1 << 20


def build_membership_filter(keys: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate matching all rows whose ``columns`` occur in ``keys``.

    False positives are possible. Equal values, including nulls, get the same result, so an exact
    downstream step sees complete groups. Column types must match on both sides. ``keys`` is
    evaluated eagerly.
    """
    return _bitmap_contains(
        keys.select(F.xxhash64(*columns).alias("_hash")), F.xxhash64(*columns)
    )


def build_duplicate_filter(
    rows: DataFrame, columns: Sequence[str], more_than: int = 1
) -> Column:
    """Like :func:`build_membership_filter`, for values whose row count exceeds ``more_than``.

    Only hashes are shuffled to compute the counts.
    """
    hash_counts = rows.groupBy(F.xxhash64(*columns).alias("_hash")).count()
    return _bitmap_contains(
        hash_counts.filter(F.col("count") > more_than), F.xxhash64(*columns)
    )


def _bitmap_contains(hashes: DataFrame, probe: Column) -> Column:
    """Build a bitmap of ``_hash`` (about one word per hash) and test the bit for ``probe``."""
    words = (
        hashes.groupBy(F.col("_hash").bitwiseAND(MAX_WORDS - 1).alias("word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(shiftrightunsigned(_hash, 58)))) AS bits")
        )
        .toArrow()
    )
    if not words.num_rows:
        return F.lit(False)
    num_words = 1 << (words.num_rows - 1).bit_length()
    bitmap = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        bitmap, words["word"].to_numpy() & (num_words - 1), words["bits"].to_numpy()
    )
    bitmap_table = pa.table(
        {"bitmap": pa.ListArray.from_arrays([0, num_words], bitmap)}
    )
    bitmap_subquery = hashes.sparkSession.createDataFrame(bitmap_table).scalar()
    word = F.get(bitmap_subquery, probe.bitwiseAND(num_words - 1).cast("int"))
    return F.getbit(word, F.shiftrightunsigned(probe, 58).cast("int")).eqNullSafe(1)
