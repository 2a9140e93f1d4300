"""Paragraph-level detection of licence notices in documents.

Spark splits each text into paragraphs, and :mod:`barlytics.llm.license_model` classifies the likely
notices. A predicted family is accepted only if the paragraph also resembles one of its templates.
Paragraphs stay in an array column on the document's row, so the scan needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from barlytics.llm import arrays
from barlytics.llm.documents import limit_arrow_batch_size, non_null_text
from barlytics.llm.license_model import (
    CLASSES,
    NONE,
    UNKNOWN,
    LicenseModel,
    train_license_model,
)

MIN_PROBABILITY = 0.5
MIN_RESEMBLANCE = 0.6

# Matches a blank line, or a newline that ends a sentence. Other newlines count as line wrapping.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)\s*+"

_PREDICTIONS_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, resemblance: double>>"
_COMPARISON_BATCH_SIZE = 512


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = MIN_PROBABILITY,
    min_resemblance: float = MIN_RESEMBLANCE,
) -> DataFrame:
    """Detect licences and return ``doc_id``, ``license``, ``families`` and ``notices`` per row.

    Each notice has a zero-based ``paragraph`` index, a ``family``, the classifier's ``probability``
    and the ``resemblance`` to the closest template. A paragraph yields one notice per family that
    meets both thresholds. It yields an ``unknown`` notice if the classifier predicts that class, or
    if its top family misses a threshold. "All rights reserved" is ignored when an open licence
    follows in the same or the next paragraph.

    ``license`` is the family of the most probable confirmed notice, otherwise ``unknown`` if there
    is any notice, otherwise ``none``. Ties go to the name that sorts last.

    Null or empty texts have no notices. Every input row, including duplicates, produces one output
    row regardless of its id or length. Other columns are ignored. Empty input gives empty output.
    """
    model = model or train_license_model()

    def predict(paragraphs: pa.Array) -> pa.Array:
        return _predict(paragraphs, model, min_probability, min_resemblance)

    def sort_key(notice: Column) -> Column:
        return struct(
            notice.family != UNKNOWN, notice.probability, notice.family.alias("family")
        )

    notices = arrow_udf(predict, _PREDICTIONS_SCHEMA)(
        split(non_null_text(), PARAGRAPH_BREAK)
    )
    doc_id = col("doc_id").cast("long")
    scanned = limit_arrow_batch_size(documents).select(doc_id, notices.alias("notices"))
    top_family = array_max(transform("notices", sort_key))["family"]
    return scanned.select(
        "doc_id",
        coalesce(top_family, lit(NONE)).alias("license"),
        sort_array(array_distinct("notices.family")).alias("families"),
        "notices",
    )


def count_license_families(scanned: DataFrame) -> DataFrame:
    """Count the ``documents`` per ``family``; ``sole`` counts those with no other family."""
    families = scanned.withColumn("family", explode_outer("families"))
    return families.groupBy(coalesce("family", lit(NONE)).alias("family")).agg(
        count("*").alias("documents"), count_if(size("families") <= 1).alias("sole")
    )


def _predict(
    documents: pa.ListArray,
    model: LicenseModel,
    min_probability: float,
    min_resemblance: float,
) -> pa.ListArray:
    """Return the list of notices for each document, given as a list of paragraphs."""
    predictions = _classify_paragraphs(documents.flatten(), model)
    doc_offsets = arrays.lengths_to_offsets(documents.value_lengths().to_numpy())
    rows = predictions["row"]
    families = np.array(CLASSES)[predictions["family"]]
    doc_indices = doc_offsets.searchsorted(rows, "right") - 1

    confirmed = (predictions["probability"] >= min_probability) & (
        predictions["resemblance"] >= min_resemblance
    )
    # Add the document index so that paragraphs are never adjacent across a document boundary.
    positions = rows + doc_indices
    open_license_positions = positions[
        confirmed & ~np.isin(families, [UNKNOWN, "proprietary"])
    ]
    overridden = predictions["reservation"] & (
        np.isin(positions, open_license_positions)
        | np.isin(positions + 1, open_license_positions)
    )
    keep_mask = (confirmed | predictions["likeliest"]) & ~overridden
    fields = {
        "paragraph": (rows - doc_offsets[doc_indices]).astype(np.int32),
        "family": np.where(confirmed, families, UNKNOWN),
        "probability": predictions["probability"].round(4),
        "resemblance": predictions["resemblance"].round(4),
    }
    notices = pa.record_batch(fields).filter(keep_mask).to_struct_array()
    return pa.ListArray.from_arrays(
        rows[keep_mask].searchsorted(doc_offsets).astype(np.int32), notices
    )


def _classify_paragraphs(
    paragraphs: pa.Array, model: LicenseModel
) -> dict[str, np.ndarray]:
    """Screen the paragraphs for likely notices, then classify those in batches."""
    screened = (
        chunk.start + model.screen(paragraphs[chunk])
        for chunk in arrays.slices(paragraphs)
    )
    notice_indices = np.concatenate([np.zeros(0, np.int64), *screened])
    results = []
    for batch in np.array_split(
        notice_indices, len(notice_indices) // _COMPARISON_BATCH_SIZE + 1
    ):
        predictions = model.classify(paragraphs.take(batch))
        results.append(predictions | {"row": batch[predictions["row"]]})
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
