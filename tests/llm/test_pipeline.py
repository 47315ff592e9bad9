import pytest

import corpus_pipeline
from salesmart.sources.scratch import materialize
from tests.llm.corpus import FOOTER, EDGE_CASE_TEXTS, with_conflicting_columns

DUPLICATE_IDS = {1_016, 1_017, 1_018, 1_019}
UPPERCASE_DUPLICATE_ID = 1_021
SHORT_DUPLICATE_IDS = set(range(1_011, 1_016))
CONTAMINATED_IDS = {1_022, 1_023}


@pytest.fixture
def documents(spark, corpus_dir):
    return with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, corpus_dir, documents
):
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == documents.dtypes
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    ids_by_stage = [{row.doc_id for row in result.collect()} for result in results]
    (
        _,
        high_quality_ids,
        cleaned_ids,
        deduplicated_ids,
        decontaminated_ids,
        packed_ids,
    ) = ids_by_stage

    assert {doc_id for doc_id in high_quality_ids if doc_id in range(240)} == {
        n for n in range(240) if n % 5
    }
    assert UPPERCASE_DUPLICATE_ID not in high_quality_ids
    assert cleaned_ids == high_quality_ids >= DUPLICATE_IDS | CONTAMINATED_IDS
    assert (
        cleaned_ids - deduplicated_ids
        == DUPLICATE_IDS - {min(DUPLICATE_IDS)} | SHORT_DUPLICATE_IDS & cleaned_ids
    )
    assert deduplicated_ids - decontaminated_ids == CONTAMINATED_IDS
    assert packed_ids == decontaminated_ids
    footer_filter = f"source = 'big' AND contains(text, '{FOOTER}')"
    assert (
        results[1].filter(footer_filter).count()
        > 0
        == results[2].filter(footer_filter).count()
    )
    assert results[2].filter("NOT n_chars <=> length(text)").isEmpty()
    assert results[3].filter("doc_id = 6").count() == 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_stages_after_quality_filter_keep_null_and_blank_texts(
    spark, corpus_dir, documents, stage
):
    blank_df = documents.filter(
        documents.text.isNull() | documents.text.isin(EDGE_CASE_TEXTS[1:3])
    )
    assert stage(spark, blank_df, corpus_dir).count() == 6


def test_empty_corpus_returns_empty_result(spark, no_corpus_dir):
    packed_df = corpus_pipeline.run(spark, no_corpus_dir)
    assert packed_df.collect() == [] and {"doc_id", "ids", "sequence_id"} < set(
        packed_df.columns
    )
