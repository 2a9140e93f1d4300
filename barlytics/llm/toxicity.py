"""Document toxicity scoring with a convolutional network and per-language thresholds.

The score depends only on the text. Language only determines the threshold, since insults are easier
to recognise in some languages than in others.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    floor,
    lead,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from barlytics.llm import convnet
from barlytics.llm.documents import limit_arrow_batch_size, non_null_text
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.session import materialize

MAX_TEXTS_PER_LABEL = 3_000
MAX_BYTES_PER_LABEL = 12 << 20
DEFAULT_THRESHOLD = 0.5
MIN_TOXIC_PER_LANGUAGE = 10

_SCORE_BINS = 100


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, per-language ``threshold`` and ``flagged``.

    ``documents`` also needs ``lang``; null is treated as a separate language. ``labels`` has
    ``doc_id`` and ``toxic``. Labels with a null in either column or an unmatched id are ignored,
    and conflicting labels resolve to toxic. Null and empty texts score like non-toxic text. Unless
    both classes are present, every text gets the smoothed toxic base rate (0.5 with no labels).
    Long texts are not truncated. Duplicate rows and rows with a null id are each scored. Extra
    columns are ignored, regardless of their names. Empty input returns an empty result.
    """
    model = fit_toxicity_model(documents, labels)
    language = struct(col("lang").cast("string").alias("name")).alias("language")
    score = toxicity_score(model, non_null_text()).alias("score")
    doc_id = col("doc_id").cast("long")
    scored_df = materialize(
        limit_arrow_batch_size(documents).select(doc_id, language, score)
    )
    thresholds = calibrate_thresholds(scored_df, labels, default_threshold)
    joined_df = broadcast_or_salted_join(scored_df, thresholds, ["language"], "doc_id")
    flagged = col("score") >= col("threshold")
    return joined_df.select("doc_id", "score", "threshold", flagged.alias("flagged"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS_PER_LABEL,
    max_bytes: int = MAX_BYTES_PER_LABEL,
) -> convnet.ConvNet:
    """Train on full texts sampled by hash, capped at ``max_texts`` and ``max_bytes`` per class.

    The toxic base rate is computed from all labels and corrects for the sample's class balance.
    """
    matched_labels = materialize(
        _deduplicate_labels(labels).join(documents.select("doc_id"), "doc_id", "semi")
    )
    class_counts = dict(matched_labels.groupBy("toxic").count().collect())
    base_rate = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)

    id_hash = xxhash64("doc_id")
    non_toxic, toxic = (
        matched_labels.filter(col("toxic") == label).orderBy(id_hash).limit(max_texts)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", non_null_text().alias("text"))
    sampled_df = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    text_bytes = octet_length("text")
    sampled_df = (
        sampled_df.filter(text_bytes <= max_bytes).select("toxic", "text").distinct()
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    sample = (
        sampled_df.withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes)
        .toArrow()
    )
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])
    return convnet.train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), base_rate
    )


def toxicity_score(model: convnet.ConvNet, text: Column) -> Column:
    """Return the probability that ``text`` is toxic, as predicted by ``model``."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return arrow_udf(score_batch, "double")(text)


def calibrate_thresholds(
    scored_df: DataFrame, labels: DataFrame, default_threshold: float
) -> DataFrame:
    """Return each ``language`` with its row ``count`` and the ``threshold`` that maximises F1.

    All labelled rows are used. Each threshold is the midpoint of the score bins it separates.
    Languages with fewer than ``MIN_TOXIC_PER_LANGUAGE`` toxic labels get ``default_threshold``.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias(
        "level"
    )
    bin_counts = (
        scored_df.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("language", score_bin)
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("labelled"))
    )
    language_window = Window.partitionBy("language")
    desc_window = language_window.orderBy(desc("level"))
    total_toxic = F.sum("toxic").over(language_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("labelled").over(desc_window) + total_toxic)
    )
    midpoint = (col("level") + lead("level", 1, -1).over(desc_window) + 1) / (
        2 * _SCORE_BINS
    )
    candidate = struct(f1.alias("f1"), midpoint.alias("threshold"))
    candidates = bin_counts.withColumn(
        "choice", when(total_toxic >= MIN_TOXIC_PER_LANGUAGE, candidate)
    )
    best_thresholds = candidates.groupBy("language").agg(
        F.max("choice")["threshold"].alias("threshold")
    )
    languages = (
        scored_df.groupBy("language").count().join(best_thresholds, "language", "left")
    )
    return languages.fillna(default_threshold, "threshold")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    typed_df = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    return typed_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
