"""Bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.frames import create_local_df
from salesmart.sources.scratch import materialize_narrow


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits for each of the two labels. Texts are never truncated."""

    documents: int = 3_000
    total_bytes: int = 8_000_000
    document_bytes: int = 250_000


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts from ``documents (doc_id, text)`` with their binary ``labels (doc_id, label)``.

    Documents are sampled in order of their hashed ids, so the sample does not depend on row order
    or partitioning. Null ids, labels other than 0 or 1 and ids with conflicting labels are skipped.
    Null texts are treated as empty. All distinct texts with the same id get that id's label.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    consistent_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    eligible = consistent_labels.join(sizes, "doc_id").filter(
        F.col("size") <= limits.document_bytes
    )
    eligible = materialize_narrow(eligible.select("doc_id", "label", "size"))

    sampled_rows = []
    for label in 0, 1:
        hash_ordered = eligible.filter(F.col("label") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        rows = hash_ordered.limit(limits.documents).collect()
        cumulative_bytes = accumulate(row["size"] for row in rows)
        sampled_rows += [
            row
            for row, total in zip(rows, cumulative_bytes)
            if total <= limits.total_bytes
        ]

    sampled_labels = create_local_df(
        documents.sparkSession, sampled_rows, eligible.schema
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").distinct().toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
