"""Tests for the toxicity classifier on held-out texts. Invented words stand in for insults."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barlytics.llm import convnet, queries
from barlytics.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.corpus import documents, generate_text, run_sql


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def surround_with_text(phrase: str, seed: int) -> str:
    return f"{generate_text(20, seed)} {phrase} {generate_text(10, -seed)}"


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(convnet, "_STEPS", 2)
    labels = np.arange(40) % 2
    texts = pa.array(
        [
            surround_with_text("grobnak " * label, seed)
            for seed, label in enumerate(labels)
        ]
    )
    model = convnet.train(texts, labels, 0.5)

    def compute_loss() -> float:
        probabilities = model.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = model.gradients(*convnet.embedding_rows(texts), labels)
    embedding_gradient = np.zeros(model.embeddings.shape)
    embedding_gradient[gradients.rows] = gradients.by_row
    params_and_grads = [
        (model.embeddings, embedding_gradient),
        *zip(model.layers(), gradients.by_layer, strict=True),
    ]
    for param, gradient in params_and_grads:
        max_index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        param.flat[max_index] += 1e-4
        assert (compute_loss() - baseline_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )
        param.flat[max_index] -= 1e-4


def test_forward_pass_matches_python_reference():
    labels = np.arange(60) % 2
    texts = [
        surround_with_text("grobnak " * label, seed)
        for seed, label in enumerate(labels)
    ]
    model = convnet.train(pa.array(texts), labels, 0.5)

    def embed_word(word: str) -> np.ndarray:
        return model.embeddings[convnet.embedding_rows(pa.array([word]))[0][:, 0]].sum(
            axis=0
        )

    def predict_probability(text: str) -> float:
        vectors = [embed_word(word) for word in re.findall(r"\w+", text.lower())]
        filters = [weights for bank in model.filters for weights in bank.swapaxes(0, 1)]
        logit = model.output_bias[0]
        for filter_index, weights in enumerate(filters):
            responses = [
                sum(row @ vector for row, vector in zip(weights, vectors[start:]))
                for start in range(len(vectors) + convnet.POOL_TOP_K)
            ]
            for rank, response in enumerate(
                sorted(responses, reverse=True)[: convnet.POOL_TOP_K]
            ):
                logit += (
                    max(0, response + model.filter_bias[rank, filter_index])
                    * model.output[rank, filter_index]
                )
        return 1 / (1 + math.exp(-logit))

    held_out_texts = [
        "",
        "Grobnak!",
        surround_with_text("neverseenbefore, étrange", 99),
        surround_with_text("grobnak", 98),
    ]
    expected = list(map(predict_probability, held_out_texts))
    assert model.probabilities(pa.array(held_out_texts)) == pytest.approx(
        expected, rel=1e-3
    )
    assert all(embed_word(word).any() for word in ("neverseenbefore", "a", "étrange"))


def test_wide_filters_learn_word_order():
    labels = np.arange(400) % 2
    phrases = ("snarf gleep", "gleep snarf")
    texts = pa.array(
        [surround_with_text(phrases[label], seed) for seed, label in enumerate(labels)]
    )
    model = convnet.train(texts[:300], labels[:300], 0.5)
    assert np.mean((model.probabilities(texts[300:]) > 0.5) == labels[300:]) >= 0.95


def test_scores_unlabelled_and_edge_case_rows_using_full_text(spark):
    insult = "grobnak, you Grobnaks"
    rows = [
        (n, surround_with_text(insult if n % 5 == 0 else "", n)) for n in range(300)
    ]
    edge_cases = [
        (402, None),
        (401, ""),
        (405, f"{generate_text(100_000, 1)} {insult}"),
        (None, insult),
        rows[5],
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    scored_rows = score_toxicity(
        documents(spark, rows + edge_cases), make_labels_df(spark, labels)
    ).collect()
    assert len(scored_rows) == len(rows + edge_cases)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        assert row.flagged == (row.score > 0.5) == ((row.doc_id or 0) % 5 == 0)


def test_falls_back_to_base_rate_with_single_class_labels(spark):
    docs_df = documents(spark, [(1, "fine"), (2, "also fine"), (3, None)])
    scores_df = score_toxicity(docs_df, make_labels_df(spark, [(1, 0), (2, 0)]))
    assert [row.score for row in scores_df.collect()] == pytest.approx([0.25] * 3)


def test_empty_input_returns_no_rows(spark):
    assert score_toxicity(documents(spark, []), make_labels_df(spark, [])).count() == 0


def test_calibrates_threshold_per_language(spark):
    class_scores = {"aa": (0.105, 0.305), "bb": (0.605, 0.905), "rare": (0.1, 0.2)}
    cases = [
        (language, n % 2)
        for language in class_scores
        for n in range(4 if language == "rare" else 30)
    ]
    rows = [
        {"doc_id": doc_id, "language": language, "score": class_scores[language][label]}
        for doc_id, (language, label) in enumerate(cases)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(cases)]
    )
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(pa.Table.from_pylist(rows)), labels_df, 0.5
    )
    thresholds = {row.language: row.threshold for row in thresholds_df.collect()}
    assert thresholds == pytest.approx({"aa": 0.205, "bb": 0.755, "rare": 0.5})


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    ground_truth = dict(
        zip(
            *run_sql("SELECT doc_id, toxic FROM labels", sample_dir)
            .to_pydict()
            .values()
        )
    )
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.3)
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in ground_truth
    }
    training_df = queries.training_labels(spark, sample_dir)
    assert training_df.filter(col("doc_id").isin(list(held_out_predictions))).isEmpty()
    assert (
        np.mean(
            [
                held_out_predictions[doc_id] == ground_truth[doc_id]
                for doc_id in held_out_predictions
            ]
        )
        >= 0.93
    )
    assert (
        np.mean(
            [
                held_out_predictions[doc_id]
                for doc_id in held_out_predictions
                if ground_truth[doc_id]
            ]
        )
        >= 0.6
    )
