"""Document quality classifier trained with positive-unlabelled (PU) learning.

A single pass extracts the :mod:`barlytics.llm.text_statistics` features of every text. Training
then minimises the non-negative risk in :mod:`barlytics.llm.unlabelled_risk`, using the trusted
documents as positives. At each step Spark sums the gradient over the whole corpus, so the model
does not depend on partitioning or file layout, whatever the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from barlytics.llm import arrays, text_statistics, unlabelled_risk
from barlytics.llm.documents import (
    limit_arrow_batch_size,
    filter_documents,
    keyed_texts,
    non_null_text,
)
from barlytics.llm.text_statistics import (
    FEATURE_NAMES,
    PROFILE_FEATURES,
    TRIGRAM_HASH_SIZE,
    UNKNOWN_TRIGRAM_FEATURE,
)
from barlytics.session import materialize

MAX_TRUSTED = 20_000
# Minimum number of distinct trusted texts that must contain a trigram for it to count as known.
FAMILIAR_MIN_COUNT = 3
ROWS_PER_TASK = 1_000_000

# The prior penalises unknown trigrams even if the corpus has no such examples to learn from. The many
# profile weights get the strongest weight decay, as they could otherwise overfit a small trusted sample.
_PRIOR_WEIGHTS = np.array(
    [-40.0 if name == UNKNOWN_TRIGRAM_FEATURE else 0.0 for name in FEATURE_NAMES]
)
_WEIGHT_DECAY = np.array(
    [
        (
            1e-4
            if n == UNKNOWN_TRIGRAM_FEATURE
            else 2e-2 if n in PROFILE_FEATURES else 3e-5
        )
        for n in FEATURE_NAMES
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """One weight per feature, followed by the intercept. ``prior`` is the fraction of good text."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 (bad) to 1 (good). A text without words scores 0."""
        weights = np.array(self.weights)

        def score_batch(packed: pa.Array) -> pa.Array:
            feature_matrix = _unpack_features(packed)
            return pa.array(
                unlabelled_risk.predict_scores(feature_matrix, weights)
                * _has_words(feature_matrix)
            )

        return arrow_udf(score_batch, "double")(features)


@dataclass(frozen=True)
class TrustedSample:
    """The known-trigram mask (``familiar``) and the ``features`` of the sampled trusted texts."""

    familiar: np.ndarray
    features: np.ndarray


def score_quality(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` that depends only on its text.

    ``trusted`` holds the ``doc_id`` of known good documents and should cover every language that
    is expected to pass. At most ``max_trusted`` of them are sampled by hash for training; null,
    duplicate and unmatched ids are ignored. Null texts and texts without words score 0, and long
    texts are not truncated. If there is no trusted text, all other texts score 0.5. Duplicate rows
    and rows with a null id are each scored. Extra columns are ignored, regardless of their names.
    Empty input returns an empty result.
    """
    features_df, model = _featurize_and_fit(documents, trusted, max_trusted)
    return features_df.select("key.doc_id", model.score(col("features")).alias("score"))


def keep_good_documents(
    documents: DataFrame, trusted: DataFrame, min_score: float
) -> DataFrame:
    """Filter to rows scoring at least ``min_score`` in :func:`score_quality`, keeping all columns.

    If there is no trusted text, the model is untrained and every text with words is kept.
    """
    features_df, model = _featurize_and_fit(documents, trusted, MAX_TRUSTED)
    threshold = min_score if any(model.weights) else min(min_score, 0.5)
    meets_threshold = model.score(col("features")) >= threshold
    return filter_documents(
        documents, features_df.select("key", meets_threshold.alias("kept"))
    )


def sample_trusted(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED
) -> TrustedSample:
    """Sample up to ``max_trusted`` trusted documents and featurise their distinct texts."""
    matched_ids = documents.select("doc_id").join(
        trusted.select("doc_id"), "doc_id", "semi"
    )
    sampled_ids = matched_ids.distinct().orderBy(xxhash64("doc_id")).limit(max_trusted)
    sampled_df = documents.select("doc_id", non_null_text().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    deduplicated_df = sampled_df.groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = limit_arrow_batch_size(
        materialize(deduplicated_df.select("text").distinct())
    )
    doc_frequencies = _sum_over_batches(
        texts, _count_document_frequencies, TRIGRAM_HASH_SIZE
    ).astype(int)
    # Leave-one-out: exclude each trusted text's own count so it is featurised like any other text.
    packed = texts.select(
        _packed_features(doc_frequencies > FAMILIAR_MIN_COUNT)
    ).toArrow()["features"]
    features = _unpack_features(packed)
    return TrustedSample(
        doc_frequencies >= FAMILIAR_MIN_COUNT, features[_has_words(features)]
    )


def extract_document_features(documents: DataFrame, sample: TrustedSample) -> DataFrame:
    """Return each row's ``key`` and packed ``features``."""
    texts = limit_arrow_batch_size(keyed_texts(documents))
    return materialize(texts.select("key", _packed_features(sample.familiar)))


def fit_quality_model(
    features_df: DataFrame, sample: TrustedSample, rows_per_task: int = ROWS_PER_TASK
) -> QualityModel:
    """Train on all rows of :func:`extract_document_features`. ``rows_per_task`` only affects performance."""
    if not len(sample.features):
        return QualityModel((0.0,) * (len(FEATURE_NAMES) + 1), math.nan)
    parallelism = features_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(features_df.count() / rows_per_task))
    corpus = features_df.select("features").coalesce(num_partitions)

    def sum_corpus_moments(weights: np.ndarray) -> np.ndarray:
        size = len(unlabelled_risk.sum_moments(sample.features[:0], weights))
        return _sum_over_batches(corpus, partial(_sum_moments, weights=weights), size)

    weights, prior = unlabelled_risk.fit(
        sample.features, sum_corpus_moments, _PRIOR_WEIGHTS, _WEIGHT_DECAY
    )
    return QualityModel(tuple(weights.tolist()), prior)


def _featurize_and_fit(
    documents: DataFrame, trusted: DataFrame, max_trusted: int
) -> tuple[DataFrame, QualityModel]:
    sample = sample_trusted(documents, trusted, max_trusted)
    features_df = extract_document_features(documents, sample)
    return features_df, fit_quality_model(features_df, sample)


def _packed_features(known_trigrams: np.ndarray) -> Column:
    """Return the features of ``text``, quantised to 16-bit integers and packed as binary."""

    def pack_features(texts: pa.Array) -> pa.Array:
        chunks = [
            text_statistics.extract_features(texts[row_slice], known_trigrams)
            for row_slice in arrays.slices(texts)
        ]
        features = np.concatenate([np.zeros(0), *chunks], axis=None)
        quantised = np.rint(features * unlabelled_risk.FEATURE_SCALE).astype("<u2")
        offsets = np.arange(len(texts) + 1) * len(FEATURE_NAMES) * quantised.itemsize
        return arrays.binary_array(quantised.view(np.uint8), offsets).cast(pa.binary())

    return arrow_udf(pack_features, "binary")("text").alias("features")


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.utf8_buffers(packed)[0].view("<u2").reshape(-1, len(FEATURE_NAMES))


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, FEATURE_NAMES.index("brevity")] < unlabelled_risk.FEATURE_SCALE


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    doc_frequencies = np.zeros(TRIGRAM_HASH_SIZE, np.int64)
    for row_slice in arrays.slices(texts):
        for trigram_hashes in text_statistics.hash_trigrams(texts[row_slice]):
            doc_frequencies[trigram_hashes] += 1
    return doc_frequencies


def _sum_moments(packed: pa.Array, weights: np.ndarray) -> np.ndarray:
    features = _unpack_features(packed)
    return unlabelled_risk.sum_moments(features[_has_words(features)], weights)


def _sum_over_batches(
    df: DataFrame, aggregate_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Map each batch of a single-column DataFrame to ``size`` integers and sum them exactly."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = aggregate_fn(batch[0])
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"place": nonzero_indices, "amount": sums[nonzero_indices]}
            )

    partial_sums = df.mapInArrow(aggregate_batches, "place long, amount long")
    total = F.sum(col("amount").cast("decimal(28, 0)")).cast("double").alias("total")
    totals = partial_sums.groupBy("place").agg(total).toArrow()
    return np.bincount(
        totals["place"].to_numpy(), totals["total"].to_numpy(), minlength=size
    )
