"""NumPy helpers for ragged arrays, stored as a flat array of values with offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Lists(NamedTuple):
    """A ragged array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """Return each value's position within its list."""
        return concat_ranges(0, self.lengths)

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def merge(self, group_offsets: np.ndarray) -> "Lists":
        """Concatenate groups of consecutive lists, delimited by ``group_offsets``."""
        return Lists(self.values, self.offsets[group_offsets])

    def sums_of(self, table: np.ndarray) -> np.ndarray:
        """For each list, sum the rows of ``table`` indexed by its values."""
        totals = np.zeros((len(self.offsets) - 1, *table.shape[1:]), table.dtype)
        nonempty = np.flatnonzero(self.lengths)
        totals[nonempty] = np.add.reduceat(
            table.take(self.values, axis=0), self.offsets[nonempty]
        )
        return totals

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return each list's distinct values and their counts. Values must be below 2**32."""
        keys, counts = np.unique(self.owners() << 32 | self.values, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << 32)
        return Lists(keys & 0xFFFFFFFF, offsets), counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` for each group ID from 0 to ``num_groups - 1``."""
    column_sums = [np.bincount(group_ids, column, num_groups) for column in matrix.T]
    return np.stack(column_sums, axis=1).astype(matrix.dtype)


def split_by_budget(sizes: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges that fit ``budget``, excluding each range's last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // budget, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 constants."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Bucket hashes uniformly by their upper 32 bits. ``num_buckets`` must be below 2**31."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_buckets >> 32


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
