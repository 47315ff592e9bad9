"""Tests for the high-level queries against their reference SQL and on empty tables."""

import pytest

from salesmart.llm import queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.texts_without_boilerplate,
    queries.similar_text_groups,
    queries.benchmark_overlap,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.secret_spans,
    queries.similar_vector_groups,
    queries.language_model_scores,
]


@pytest.mark.parametrize("data", ["corpus_dir", "sample_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_empty_result(spark, no_corpus_dir, query):
    assert query(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.secret_spans])
def test_invalid_bytes_are_read_as_replacement_characters(spark, tmp_path, query):
    # The invalid UTF-8 is intentional, and the password is fake.
    prefix_expr = "explode(array(string(x'ff'), '\ufffd')) AS start"
    documents_df = spark.range(1).selectExpr("id AS doc_id", prefix_expr)
    documents_df = documents_df.selectExpr(
        "doc_id", "start || ' password=abcdefg' AS text"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    first_row, second_row = query(spark, str(tmp_path)).drop("offset").collect()
    assert first_row == second_row
