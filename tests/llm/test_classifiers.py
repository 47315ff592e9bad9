"""Tests for the quality and toxicity classifiers on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from salesmart.llm import gru, queries
from salesmart.llm.quality import fit_quality
from salesmart.llm.samples import SampleLimits, sample_labelled_texts
from salesmart.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity, train
from salesmart.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_insults,
    generate_low_quality_text,
    generate_prose,
)


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def score_texts(spark, model, texts) -> np.ndarray:
    return (
        model.score(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .toArrow()["score"]
        .to_numpy()
    )


def held_out(scores_df, data_dir: str, threshold: float) -> pd.DataFrame:
    scores_pdf = scores_df.toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    return scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )


class TestSample:
    def test_skips_invalid_conflicting_and_unmatched_labels(self, spark):
        rows = [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (None, "e"),
        ]
        labels = [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, 0),
            (3, 1),
            (4, None),
            (4, 7),
            (None, 1),
            (5, 1),
        ]
        documents_df = create_local_df(spark, rows, "doc_id long, text string")
        texts, classes = sample_labelled_texts(
            documents_df, create_labels_df(spark, labels), SampleLimits()
        )
        assert list(zip(texts.to_pylist(), classes)) == [("", 0), ("a", 1), ("b", 1)]

    @pytest.mark.parametrize(
        "bound", [SampleLimits(4, 10**6, 500), SampleLimits(50, 450, 500)]
    )
    def test_applies_sample_limits_per_label(self, spark, bound):
        documents_df = create_documents_df(
            spark, [f"{i:100}" for i in range(40)] + ["x" * 501] * 40
        )
        labels_df = create_labels_df(spark, [(i, i % 2) for i in range(80)])
        texts, classes = sample_labelled_texts(documents_df, labels_df, bound)
        assert np.bincount(classes).tolist() == [4, 4]
        assert {len(text) for text in texts.to_pylist()} == {100}


class TestQuality:
    def test_classifies_held_out_documents(self, spark, sample_dir):
        held_out_pdf = held_out(
            queries.quality_scores(spark, sample_dir), sample_dir, 0.7
        )
        assert (
            (held_out_pdf.predicted == held_out_pdf.quality)
            .groupby(held_out_pdf.quality)
            .mean()
            >= 0.94
        ).all()

    def test_scores_full_text_and_handles_edge_cases(self, spark, corpus_dir):
        long_low_quality_text = (
            generate_prose(1, 200) + " " + generate_low_quality_text(3) * 2_000
        )
        texts = [
            generate_prose(900, 200_000),
            long_low_quality_text,
            "unheard " * 50,
            *EDGE_CASE_TEXTS,
        ]
        scores = score_texts(
            spark, queries.train_quality_model(spark, corpus_dir), texts
        )
        assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] < 0.7
        assert (
            scores[3] == scores[4] == scores[5]
            and ((0 <= scores) & (scores <= 1)).all()
        )


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    texts = [
        add_insults(generate_prose(seed), seed) if seed % 2 else generate_prose(seed)
        for seed in range(200)
    ]
    return train(pa.array(texts), np.arange(200) % 2, TrainingConfig(steps=200))


class TestToxicity:
    def test_classifies_held_out_documents(self, spark, samples):
        data_dir = str(samples / "sf0.1")
        held_out_pdf = held_out(queries.toxicity_scores(spark, data_dir), data_dir, 0.3)
        positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
        assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.8

    def test_detects_insult_at_any_position(self, model):
        words = generate_prose(999, 100).split()
        texts = [" ".join([*words[:i], "NITWIT!", *words[i:]]) for i in range(101)]
        assert model.predict(pa.array(texts)).min() > 0.3

    def test_detects_unseen_spelling_from_character_features(self, model):
        assert model.predict(pa.array([f"{generate_prose(999)} dunderheads"]))[0] > 0.3

    def test_detects_insults_at_end_of_long_text_and_handles_edge_cases(
        self, spark, model
    ):
        clean_text = generate_prose(900, 50_000)
        scores = score_texts(
            spark,
            model,
            [clean_text, clean_text + " " + add_insults("a b", 1), *EDGE_CASE_TEXTS],
        )
        assert scores[0] < 0.3 < scores[1]
        assert (
            scores[2] == scores[3] == scores[4]
            and ((0 <= scores) & (scores <= 1)).all()
        )
        assert scores[2:].max() < 0.3

    def test_gradients_match_finite_differences(self):
        rng = np.random.default_rng(1)
        shapes = (param.shape for param in gru.init_weights(3, 2, rng))
        weights = gru.Weights(*(rng.normal(size=shape) for shape in shapes))
        inputs = rng.normal(size=(5, 3, 4))
        d_outputs = rng.normal(size=4)
        mask = np.arange(5)[:, None] < [5, 3, 1, 5]
        d_weights, d_inputs = gru.forward(weights, inputs, mask)[1](d_outputs)
        for values, gradient in zip([*weights, inputs], [*d_weights, d_inputs]):
            for index in np.ndindex(values.shape):
                losses = []
                for delta in (1e-6, -2e-6):
                    values[index] += delta
                    losses.append(gru.forward(weights, inputs, mask)[0] @ d_outputs)
                values[index] += 1e-6
                assert gradient[index] == pytest.approx(
                    (losses[0] - losses[1]) / 2e-6, abs=1e-6
                )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_model_fitted_without_labels_returns_neutral_scores(spark, fit):
    model = fit(create_documents_df(spark, ["text"]), create_labels_df(spark, []))
    assert score_texts(spark, model, ["text", None]).tolist() == [0.5, 0.5]
