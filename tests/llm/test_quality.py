"""Tests for the quality classifier, trained without negative labels. Junk texts are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barlytics.llm import quality, queries, text_statistics, unlabelled_risk
from barlytics.llm.learning import sigmoid
from barlytics.llm.unlabelled_risk import FEATURE_SCALE, Moments, sum_moments
from tests.llm.corpus import count_row_values, documents, generate_text, run_sql, words

JUNK_GENERATORS = (
    lambda seed: " | ".join(words(60, seed)),
    lambda seed: "!! ".join(words(60, seed)).upper(),
    lambda seed: " ".join(words(1, seed) * 60),
)


def make_mixed_corpus() -> list[tuple[int, str]]:
    """Return (doc_id, text) rows in which every fourth document is junk."""
    return [
        (n, JUNK_GENERATORS[n % 3](n) if n % 4 == 0 else generate_text(40 + n % 300, n))
        for n in range(1_200)
    ]


def randomize_letters(text: str, seed: int) -> str:
    rng = random.Random(seed)
    return re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxyz"), text)


@pytest.fixture(scope="module")
def fitted(spark):
    docs_df = documents(spark, make_mixed_corpus())
    trusted_df = spark.range(900).filter("id % 4 > 0").toDF("doc_id")
    sample = quality.sample_trusted(docs_df, trusted_df, max_trusted=400)
    features_df = quality.extract_document_features(docs_df, sample)
    return sample, features_df, quality.fit_quality_model(features_df, sample)


def test_estimates_prior_and_detects_junk_with_only_positive_labels(fitted):
    sample, features_df, model = fitted
    assert len(sample.features) == 400
    assert model.prior == pytest.approx(0.75, abs=0.05)
    scores = features_df.select("key.doc_id", model.score(col("features"))).collect()
    assert all((score >= 0.7) == (doc_id % 4 > 0) for doc_id, score in scores)


def test_model_is_independent_of_partitioning_and_task_size(fitted):
    sample, features_df, model = fitted
    assert (
        quality.fit_quality_model(
            features_df.repartition(12), sample, rows_per_task=100
        )
        == model
    )


def test_rejects_gibberish_formatted_like_prose(spark, fitted):
    sample, _, model = fitted
    docs_df = documents(
        spark, [(n, randomize_letters(generate_text(200, n), n)) for n in range(50)]
    )
    scores_df = quality.extract_document_features(docs_df, sample).select(
        model.score(col("features"))
    )
    assert max(row[0] for row in scores_df.collect()) < 0.3


@pytest.mark.parametrize(
    "text",
    ["Él dijo: NO, no no* 42!\nno no " + "x" * 30, "ab", generate_text(600, 1)],
    ids=len,
)
def test_features_match_python_reference(text):
    data = text.encode()
    tokens = text.encode().lower().split()
    punctuation = ".,;:'\"()-?"
    symbols = set(string.punctuation) - set(punctuation)
    char_classes = (string.ascii_uppercase, string.digits, punctuation, symbols, "\n")
    bigrams = list(pairwise(tokens))
    word_feature_counts = (
        sum(chr(word[-1]) in symbols for word in tokens),
        sum(first == second for first, second in bigrams),
        len(bigrams) - len({(i // 256, bigram) for i, bigram in enumerate(bigrams)}),
        sum(len(word) <= 3 for word in tokens),
        sum(len(word) > 24 for word in tokens),
    )
    trigrams = (int.from_bytes(data[i : i + 3]) for i in range(len(data) - 2))
    hashes = [trigram * 0x9E3779B1 % 2**32 >> 14 for trigram in trigrams]
    buckets = Counter(hash_value % 64 for hash_value in hashes)
    total = max(1, len(hashes))
    expected = [
        *(
            math.sqrt(sum(chr(byte) in chars for byte in data) / len(data))
            for chars in char_classes
        ),
        *(math.sqrt(count / len(tokens)) for count in word_feature_counts),
        1 / (len(tokens) + 1),
        max(0, sum(hash_value % 3 > 0 for hash_value in hashes) / total - 0.1),
        *(math.sqrt(buckets[bucket] / total) for bucket in range(64)),
    ]
    known_trigram_mask = np.arange(text_statistics.TRIGRAM_HASH_SIZE) % 3 == 0
    actual = text_statistics.extract_features(
        pa.array(["before", text, "", "after"]), known_trigram_mask
    )
    assert actual[1] == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.score_quality(
            documents(spark, []), spark.range(5).toDF("doc_id")
        ).count()
        == 0
    )


def test_scores_edge_case_rows_using_full_text(spark):
    text_with_junk_suffix = f"{generate_text(300, 1)} {JUNK_GENERATORS[0](1) * 2_000}"
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, text_with_junk_suffix),
        (None, generate_text(99, 1)),
    ]
    rows = [*make_mixed_corpus(), *edge_cases, *[(-5, generate_text(99, 1))] * 2]
    trusted_df = spark.sql(
        "SELECT nullif(id DIV 2 * 2 + 1, 3) AS doc_id FROM range(2000)"
    )
    scored_rows = quality.score_quality(documents(spark, rows), trusted_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert scores[-1] == scores[-2] == scores[-3] == 0
    assert scores[-4] < 0.3 < 0.7 < scores[None] == scores[-5] <= 1


def test_rejects_only_empty_text_when_no_documents_are_trusted(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "")])
    empty_trusted_df = spark.range(0).toDF("doc_id")
    assert dict(quality.score_quality(docs_df, empty_trusted_df).collect()) == {
        1: 0.5,
        2: 0,
    }
    assert list(
        count_row_values(
            quality.keep_good_documents(docs_df, empty_trusted_df, 0.7), "doc_id"
        )
    ) == [(1,)]


@pytest.mark.parametrize("prior", [0.3, 0.99], ids=["unbiased", "held at zero"])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    positives = rng.integers(FEATURE_SCALE // 2, FEATURE_SCALE, (50, 3))
    unlabelled = rng.integers(0, FEATURE_SCALE, (80, 3))

    def compute_risk(weights: np.ndarray) -> float:
        positive_mean, unlabelled_mean = (
            sigmoid(rows / FEATURE_SCALE @ weights[:-1] + weights[-1]).mean()
            for rows in (positives, unlabelled)
        )
        return prior * (1 - positive_mean) + max(
            0, unlabelled_mean - prior * positive_mean
        )

    weights = np.array([1.0, 2.0, 3.0, -3.0])
    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights)) / 1e-7
        for step in np.eye(4) * 1e-7
    ]
    moments = (
        Moments.from_sums(sum_moments(rows, weights))
        for rows in (positives, unlabelled)
    )
    assert unlabelled_risk.risk_gradient(*moments, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = run_sql("SELECT doc_id, quality FROM labels", sample_dir)
    ground_truth = dict(zip(*labels.to_pydict().values()))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in ground_truth
    ]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
