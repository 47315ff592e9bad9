"""Tests for corpus query plan properties that matter at scale but do not show in small results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import jaccard, rows
from salesmart.llm.boilerplate import drop_boilerplate
from salesmart.llm.credentials import scan_secrets
from salesmart.llm.quality import QualityModel
from salesmart.llm.toxicity import TrainingConfig, train
from tests.llm.corpus import create_documents_df, replace_words, generate_prose
from tests.support import (
    NO_BROADCAST_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    get_final_plan,
    get_physical_plan,
    settings,
)

SCORERS = {
    "quality": QualityModel(np.zeros((8, 2)), np.eye(2), np.zeros(2)).score,
    "toxicity": train(
        pa.array([], pa.string()), np.zeros(0, int), TrainingConfig(buckets=8)
    ).score,
    "secrets": lambda df: scan_secrets(df).withColumn("score", F.size("findings")),
}


@pytest.mark.parametrize("name", SCORERS)
def test_score_filter_evaluates_udf_once_without_shuffle(spark, corpus_dir, name):
    scored_df = SCORERS[name](spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    plan = get_physical_plan(scored_df.filter("score > 0").select("doc_id", "score"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_heavily_duplicated_page_triggers_skew_join(spark):
    pages_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "md5(string(id)) AS url",
        "'site' AS site",
        "'menu\n' || if(id % 3 = 0, 0, id) AS text",
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = get_final_plan(
            drop_boilerplate(pages_df, "site").agg(F.max("url"), F.max("text"))
        )
    assert "skew=true" in plan and "Python" not in plan


def test_broadcasts_keys_only_up_to_row_limit(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 10)
    with settings(spark, NO_BROADCAST_CONF):
        small_df, large_df = (
            rows.broadcast_if_small(spark.range(count)) for count in (10, 11)
        )
        assert "Broadcast" in get_physical_plan(spark.range(99).join(small_df, "id"))
        assert "Broadcast" not in get_physical_plan(
            spark.range(99).join(large_df, "id")
        )


@pytest.mark.parametrize(
    ("text_of", "group_size"),
    [
        (lambda seed: replace_words(generate_prose(1, 200), 1, seed), 1_000),
        (lambda seed: f"{generate_prose(1, 190)} {generate_prose(2 + seed, 60)}", 1),
    ],
    ids=["near copies", "one long passage in all"],
)
def test_large_candidate_group_avoids_cross_partition_comparisons(
    spark, monkeypatch, text_of, group_size
):
    tile_row_counts = []
    original_into_tiles = jaccard.into_tiles

    def spy_into_tiles(*args):
        tiles_df = original_into_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "into_tiles", spy_into_tiles)
    documents_df = create_documents_df(spark, list(map(text_of, range(1_000))))
    groups_df = jaccard.find_near_duplicate_groups(documents_df, part_shingles=20_000)
    assert groups_df.groupBy("group_size").count().collect() == [(group_size, 1_000)]
    assert sum(tile_row_counts) == 0
