"""A fixed-size bitmap filter that lets tasks skip hashes that cannot match in a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """A single-hash Bloom filter over a column of hashes, broadcast as ``2**bits / 8`` bytes.

    Adding hashes raises the false positive rate but never causes false negatives, so the
    downstream join stays exact.
    """

    def __init__(self, rows: DataFrame, column: str, bits: int):
        self._mask = 2**bits - 1
        position = F.col(column).bitwiseAND(self._mask)
        positions = rows.select(
            F.shiftright(position, 6).alias("word"), (position % 64).alias("bit")
        )
        flags = F.bit_or(F.expr("shiftleft(1L, CAST(bit AS int))")).alias("flags")
        nonzero_words = positions.groupBy("word").agg(flags).toArrow()
        bitmap = np.zeros(self._mask // 64 + 1, "<i8")
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["flags"].to_numpy()
        self._bytes = rows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & self._mask
        return (self._bytes.value[positions >> 3] >> (positions & 7) & 1).astype(bool)
