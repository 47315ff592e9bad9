"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its hash. Shingles that two sets share cancel when their
sketches are XORed, so the Hamming distance of the sketches never exceeds the symmetric difference
of the sets. The bound still holds when the 2**64 bits are folded into a few machine words, and when
they are split into segments and the differing segments are counted.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    Lists,
    hash_to_bucket,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from salesmart.llm.texts import LOWER_CASE, Tokens, hash_ngrams, split_words

_FOLDED_BITS_PER_DIFFERENCE = 16


class Sketches(NamedTuple):
    """Parameters of one sketch per set and size band; ``offsets`` groups them by set.

    ``allowances`` holds the maximum number of segments in which a similar set can differ.
    """

    offsets: np.ndarray
    bands: np.ndarray
    allowances: np.ndarray
    segment_counts: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = hash_ngrams(
        split_words(texts, LOWER_CASE).hashed(), shingle_size, keep_short=True
    )
    for text_shingles in np.split(shingles.values, shingles.offsets[1:-1]):
        text_shingles.sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets] = True
    return shingles.keep(is_new[:-1])


def plan_sketches(sizes: np.ndarray, threshold: Fraction) -> Sketches:
    """Compute the sketch parameters for sets of the given sizes.

    A band covers all sizes of one bit length, and a pair is joined in the band of its smaller set.
    So a set is sketched for every band from that of its smallest possible match to its own.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_band = np.frexp(-(-sizes * numerator // denominator))[1]
    max_band = np.frexp(sizes)[1]
    band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
    bands = concat_ranges(min_band, band_counts)
    max_sizes = (1 << bands) - 1
    max_mismatches = (
        np.minimum(np.repeat(sizes, band_counts), max_sizes)
        * (denominator - numerator)
        // numerator
    )
    # Use 25% more segments than the pigeonhole principle requires so joins can skip frequent ones.
    segment_counts = max_sizes * (denominator - numerator) // numerator * 5 // 4 + 2
    return Sketches(
        lengths_to_offsets(band_counts), bands, max_mismatches, segment_counts
    )


def compute_segment_keys(shingle_sets: Lists, sketches: Sketches) -> Lists:
    """Return each sketch's join keys: a checksum of each segment's band, index and set bits."""
    bits = shingle_sets.take(Lists(sketches.bands, sketches.offsets).owners())
    counts = sketches.segment_counts
    offsets = lengths_to_offsets(sketches.segment_counts)
    segments = hash_to_bucket(bits.values, np.repeat(counts, bits.lengths))
    segments += np.repeat(offsets[:-1], bits.lengths)
    prefix_xor = np.zeros(len(bits.values) + 1, np.uint64)
    np.bitwise_xor.accumulate(bits.values, out=prefix_xor[1:])
    boundary_xor = prefix_xor[
        lengths_to_offsets(np.bincount(segments, minlength=offsets[-1]))
    ]
    segment_salts = splitmix64(concat_ranges(sketches.bands << 32, counts))
    return Lists(
        (boundary_xor[1:] ^ boundary_xor[:-1] ^ segment_salts).view(np.int64), offsets
    )


def cluster_similar_texts(
    texts: pa.Array, sides: np.ndarray, shingle_size: int, threshold: Fraction
) -> np.ndarray:
    """Return the smallest index in each text's connected component. Texts must not be blank.

    If ``sides`` has two values, only texts on different sides are compared. A text is compared
    only with unvisited texts, so a group of n near-duplicates costs about n verifications.
    Folded sketches prune most other pairs before verification.
    """
    shingle_sets = _build_exact_shingle_sets(texts, shingle_size)
    sizes, (numerator, denominator) = shingle_sets.lengths, threshold.as_integer_ratio()
    sketches = _build_folded_sketches(
        shingle_sets, int(sizes.mean() * (denominator - numerator) / numerator)
    )
    shingle_mask = np.zeros(shingle_sets.values.max() + 1, np.int32)
    is_self_join = sides.min() == sides.max()
    roots = np.full(len(sizes), -1)

    def find_unvisited_matches(index: int) -> np.ndarray:
        unvisited = np.flatnonzero(
            (roots < 0) & (is_self_join | (sides != sides[index]))
        )
        distances = np.bitwise_count(sketches[unvisited] ^ sketches[index]).sum(
            axis=1, dtype=np.int64
        )
        distances = np.maximum(distances, abs(sizes[unvisited] - sizes[index]))
        size_sums = sizes[unvisited] + sizes[index]
        candidates = unvisited[
            distances * (denominator + numerator)
            <= size_sums * (denominator - numerator)
        ]
        if not len(candidates):
            return candidates
        text_shingles = shingle_sets.values[
            shingle_sets.offsets[index] : shingle_sets.offsets[index + 1]
        ]
        shingle_mask[text_shingles] = 1
        overlap = shingle_sets.take(candidates).sums_of(shingle_mask).astype(np.int64)
        shingle_mask[text_shingles] = 0
        return candidates[
            overlap * denominator
            >= (sizes[candidates] + sizes[index] - overlap) * numerator
        ]

    for root in range(len(sizes)):
        if roots[root] < 0:
            roots[root], stack = root, [root]
            while stack and roots.min() < 0:
                matches = find_unvisited_matches(stack.pop())
                roots[matches] = root
                stack.extend(matches)
    return roots


def _build_exact_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return each text's distinct shingles, dictionary-encoded per batch instead of hashed."""
    codes = split_words(texts, LOWER_CASE).codes
    counts = np.maximum(codes.lengths - shingle_size + 1, 1)
    starts = concat_ranges(codes.offsets[:-1], counts)
    ends = np.repeat(codes.offsets[1:], counts)
    shingle_words = np.empty((len(starts), shingle_size), np.int32)
    for position in range(shingle_size):
        shingle_words[:, position] = codes.values.take(starts + position, mode="clip")
        shingle_words[starts + position >= ends, position] = -1
    buffers = [None, pa.py_buffer(shingle_words)]
    shingles = pa.Array.from_buffers(
        pa.binary(4 * shingle_size), len(shingle_words), buffers
    )
    return Tokens.of(shingles, lengths_to_offsets(counts)).codes.counted()[0]


def _build_folded_sketches(shingle_sets: Lists, n_differences: int) -> np.ndarray:
    """Fold each sketch into enough 64-bit words to resolve about ``n_differences`` differences."""
    width = n_differences * _FOLDED_BITS_PER_DIFFERENCE // 64 + 1
    bit_positions = hash_to_bucket(splitmix64(shingle_sets.values), 64 * width)
    sketches = np.zeros(len(shingle_sets.lengths) * width, np.int64)
    np.bitwise_xor.at(
        sketches,
        shingle_sets.owners() * width + (bit_positions >> 6),
        1 << (bit_positions & 63),
    )
    return sketches.view(np.uint64).reshape(-1, width)
