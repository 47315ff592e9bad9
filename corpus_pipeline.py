"""A five-stage pipeline that turns raw documents into packed training sequences.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every
stage except the last preserves its input columns, including extra ones. IDs may be null or
duplicated, and every stage accepts empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.boilerplate import drop_boilerplate
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.jaccard import SimilarityConfig, drop_near_duplicates
from salesmart.llm.packing import chunk_documents, pack_chunks
from salesmart.llm.tokenization import Encoder
from salesmart.session import build_session
from salesmart.sources.exports import read_with_inferred_schema
from salesmart.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold. Null text is scored as empty."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = queries.train_quality_model(spark, sf_dir).score(rows)
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    return drop_boilerplate(docs, "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest ID per group. Rows with no words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with null text are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk with its token IDs and packed position. Null text becomes the end ID."""
    encoder = Encoder.load(queries.VOCABULARY)
    chunks = chunk_documents(docs, encoder, queries.SEQUENCE_TOKENS, queries.END_ID)
    return pack_chunks(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
