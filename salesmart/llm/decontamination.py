"""Detecting evaluation benchmark contamination in training documents.

This is a set similarity join with prefix, length and positional filters, based on "Efficient
Similarity Joins for Near Duplicate Detection" (Xiao et al., 2008). Each window of a benchmark item
is a set of word shingles. A document that contains the window must contain its rarest shingles, so
only those are used as join keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import coalesce_zero
from salesmart.llm.arrays import (
    Lists,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from salesmart.llm.batches import map_slices, map_texts
from salesmart.llm.hash_filter import HashFilter
from salesmart.llm.rows import broadcast_if_small, digest, with_row_id
from salesmart.llm.texts import ALPHANUMERIC, hash_ngrams, split_words
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize_narrow

_SHINGLE_WORDS = 3
_PROBES_SCHEMA = (
    "array<struct<shingle: long, place: long, lead: long, context: array<string>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_mismatches: int = 0,
    filter_bits: int = 26,
) -> DataFrame:
    """Find the overlap of each row of ``documents (doc_id, text)`` with ``benchmark (item_id, text)``.

    Words are runs of letters and digits, with A-Z lowercased. Each item is split into sliding
    windows of ``window_size`` words; a shorter item forms a single window. A window matches where
    the document has the same word sequence with at most ``max_mismatches`` substitutions. For short
    windows, the tolerance is capped at one substitution per three words after the first three.

    The result has ``doc_id``, ``n_words``, the merged ``spans`` of all matches (0-based word
    offsets, end exclusive), their word count ``n_hit``, and the sorted ``item_ids`` as strings.
    A null text has no words. Items with a null ID produce hits but are not listed, and item IDs are
    deduplicated. Duplicate documents each get their own row. Other columns are ignored.

    The texts are read twice and never shuffled. The benchmark can be arbitrarily large: tasks
    receive only a bitmap of ``2**filter_bits`` bits, which prefilters shingles before the join.
    """
    windows = materialize_narrow(_extract_windows(benchmark, window_size))
    widths = (
        windows.select(F.least(F.size("words"), F.lit(_SHINGLE_WORDS)))
        .distinct()
        .collect()
    )
    widths = sorted({_SHINGLE_WORDS, *(width for (width,) in widths)})
    prefixes = materialize_narrow(
        _select_prefix_shingles(windows, documents, widths, max_mismatches, filter_bits)
    )
    scanned_docs = _scan_for_probes(
        documents, HashFilter(prefixes, "shingle", filter_bits), widths, window_size
    )
    hits = materialize_narrow(_find_occurrences(scanned_docs, prefixes))

    matched_windows = skew_safe_join(
        hits.select("row", "words").distinct(), windows, "words"
    )
    matched_items = matched_windows.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = _merge_spans(hits).join(matched_items, "row")
    return scanned_docs.join(contamination, "row", "left").select(
        "doc_id",
        "n_words",
        coalesce_zero("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows whose ``text`` contains any benchmark window, preserving all columns."""
    keyed_docs = documents.select(
        F.struct("*").alias("row"), digest("text").alias("doc_id")
    )
    contamination = find_contamination(
        keyed_docs.select("doc_id", "row.text"), benchmark, window_size
    )
    contaminated_ids = broadcast_if_small(
        contamination.filter("n_hit > 0").select("doc_id").distinct()
    )
    return skew_safe_join(keyed_docs, contaminated_ids, "doc_id", "anti").select(
        "row.*"
    )


def _extract_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the items' sliding windows as distinct ``(item_id, words, shingles)`` rows."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, ALPHANUMERIC)
        words = tokens.vocabulary.take(tokens.codes.values).view(pa.string())
        shingles = hash_ngrams(
            tokens.hashed(), min(window_size, _SHINGLE_WORDS), keep_short=True
        )
        return to_struct_array(
            words=to_list_array(words, tokens.codes.offsets),
            shingles=to_list_array(shingles.values.view(np.int64), shingles.offsets),
        )

    tokenized = map_texts(
        tokenize, "text", "struct<words: array<string>, shingles: array<long>>"
    )
    items = benchmark.select(F.col("item_id").cast("string"), tokenized.alias("item"))
    last_start = F.greatest(F.size("item.words") - window_size + 1, F.lit(1))
    items = items.filter(F.size("item.words") > 0)
    items = items.withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
    return items.select(
        "item_id",
        F.slice("item.words", "first", window_size).alias("words"),
        F.slice(
            "item.shingles", "first", max(window_size - _SHINGLE_WORDS + 1, 1)
        ).alias("shingles"),
    ).distinct()


def _select_prefix_shingles(
    windows: DataFrame,
    documents: DataFrame,
    widths: list[int],
    max_mismatches: int,
    filter_bits: int,
) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed mismatches can alter."""
    tolerance = F.least(
        F.floor((F.size("shingles") - 1) / _SHINGLE_WORDS), F.lit(max_mismatches)
    )
    shingles = (
        windows.select("words", "shingles", tolerance.alias("tolerance"))
        .distinct()
        .select(
            "words", "tolerance", F.posexplode("shingles").alias("offset", "shingle")
        )
    )
    hash_filter = HashFilter(
        windows.select(F.explode("shingles").alias("shingle")), "shingle", filter_bits
    )

    def count_shingles(texts: pa.Array) -> pa.RecordBatch:
        hashes, _ = _find_matching_shingles(
            split_words(texts, ALPHANUMERIC).hashed(), hash_filter, widths
        )
        return pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
        )

    counts = map_slices(count_shingles, documents, "shingle long, uses long")
    counts = counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("words").orderBy(
        coalesce_zero("uses"), "shingle", "offset"
    )
    return (
        skew_safe_join(shingles, counts, "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.col("tolerance") * _SHINGLE_WORDS + 1)
        .filter("uses > 0")
        .select("shingle", "offset", "words", "tolerance")
    )


def _scan_for_probes(
    documents: DataFrame, hash_filter: HashFilter, widths: list[int], window_size: int
) -> DataFrame:
    """Assign each document a ``row`` ID and extract ``probes``: filtered shingles with context."""

    def extract_probes(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, ALPHANUMERIC)
        codes, offsets = tokens.codes
        shingles, positions = _find_matching_shingles(
            tokens.hashed(), hash_filter, widths
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(
            positions - max(window_size - _SHINGLE_WORDS, 0), offsets[doc_indices]
        )
        lengths = np.minimum(positions + window_size, offsets[doc_indices + 1]) - starts
        context = tokens.vocabulary.take(codes[concat_ranges(starts, lengths)]).view(
            pa.string()
        )
        probes = to_struct_array(
            shingle=shingles,
            place=positions - offsets[doc_indices],
            lead=positions - starts,
            context=to_list_array(context, lengths_to_offsets(lengths)),
        )
        probes = to_list_array(probes, np.searchsorted(positions, offsets))
        return to_struct_array(n_words=np.diff(offsets), probes=probes)

    scan_result = map_texts(
        extract_probes, "text", f"struct<n_words: long, probes: {_PROBES_SCHEMA}>"
    )
    return with_row_id(
        documents.select("doc_id", scan_result.alias("it")).select("doc_id", "it.*"),
        "row",
    )


def _find_matching_shingles(
    words: Lists, hash_filter: HashFilter, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start positions of shingles passing the filter, sorted by position."""
    hashes, positions = [], []
    for width in widths:
        shingles = hash_ngrams(words, width)
        match_indices = np.flatnonzero(hash_filter.passes(shingles.values))
        doc_indices = np.searchsorted(shingles.offsets, match_indices, "right") - 1
        hashes.append(shingles.values[match_indices].view(np.int64))
        positions.append(
            match_indices - shingles.offsets[doc_indices] + words.offsets[doc_indices]
        )
    order = np.argsort(np.concatenate(positions))
    return np.concatenate(hashes)[order], np.concatenate(positions)[order]


def _find_occurrences(scanned_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(row, start, end, words)`` for each window match, verified word by word."""
    candidates = skew_safe_join(
        scanned_docs.select("row", "n_words", F.inline("probes")), prefixes, "shingle"
    )
    start = F.col("place") - F.col("offset")
    length = F.size("words")
    # The shingle's offset determines the window's span, which must lie within the document.
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    aligned_words = F.slice(
        "context", (F.col("lead") - F.col("offset") + 1).cast("int"), length
    )
    mismatches = F.array_remove(
        F.zip_with(aligned_words, "words", lambda a, b: a == b), True
    )
    verified = candidates.filter(
        F.when(in_bounds, F.size(mismatches) <= F.col("tolerance"))
    )
    return verified.select(
        "row", start.alias("start"), (start + length).alias("end"), "words"
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans for each ``row``."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.select("row", "start", "end", (F.col("start") > prev_max_end).alias("gap"))
        .withColumn("span", F.count_if("gap").over(by_position))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
