"""Queries running each operator with production settings on a directory of ``<table>.parquet``.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``benchmark (item_id, text)`` and ``embeddings (vec_id, embedding)``. Large outputs, such
as token ids or lists of spans, are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.boilerplate import drop_boilerplate
from salesmart.llm.chat import format_conversations, summarize_conversations, text_parts
from salesmart.llm.credentials import scan_secrets
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from salesmart.llm.language_model import score_documents
from salesmart.llm.packing import chunk_documents, pack_chunks
from salesmart.llm.quality import QualityModel, fit_quality
from salesmart.llm.tokenization import Encoder
from salesmart.llm.toxicity import fit_toxicity
from salesmart.llm.vector_dedup import find_near_duplicate_vectors
from salesmart.sources.exports import read_with_inferred_schema

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0

_LABEL_FOLDS = 4
_TEXT_FOLDS = 7


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    return _select_predictions(
        train_quality_model(spark, data_dir).score(documents), QUALITY_THRESHOLD
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    return fit_quality(documents, _load_training_labels(spark, data_dir, "quality"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 75% of the labels."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    model = fit_toxicity(documents, _load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(documents), TOXICITY_THRESHOLD)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat within each document's site (``source``)."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    cleaned = drop_boilerplate(documents, "source", count_column="n_dropped")
    return cleaned.select("doc_id", "source", "text", "n_dropped")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    encoder = Encoder.load(VOCABULARY, tokenizer_dir)
    chunks = chunk_documents(documents, encoder, SEQUENCE_TOKENS, END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a word-trigram Jaccard similarity of at least 0.9."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(words=3, threshold=0.9)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    contamination = find_contamination(
        documents, read_with_inferred_schema(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compute_chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows and summarize each formatted conversation."""
    turns = conversations.withColumn("parts", text_parts("text"))
    return summarize_conversations(
        format_conversations(turns, Encoder.load(VOCABULARY, tokenizer_dir))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong findings by kind and list all findings as ``kind:start:end``."""

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_with_inferred_schema(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and group at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    scores = score_documents(documents, documents.filter(~_is_held_out(_TEXT_FOLDS)))
    return scores.select(
        "doc_id", _is_held_out(_TEXT_FOLDS).alias("held_out"), *scores.columns[1:]
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out(_LABEL_FOLDS)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(_LABEL_FOLDS).alias("held_out"), "score", predicted
    )
