"""Exact term counts by language and source, keyed by a 64-bit digest of each term.

Each task pre-aggregates its texts and writes the partial counts to Parquet. The counting jobs then
read and shuffle only the digest columns. Term strings are read only for frequent digests, and are
reduced to their min and max before the shuffle. A mismatch indicates a hash collision: the smallest
term keeps the digest, the others are rehashed, and the aggregation is retried.

A digest's document frequency is at least that of any of its terms, so no frequent term is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from barlytics.llm import arrays
from barlytics.llm.documents import limit_arrow_batch_size
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.session import new_work_folder, write_pass

DIGEST_BITS = 64
COUNT_BATCH_BYTES = 12 << 20
TERM_KEY = ["lang", "digest"]

# Terms consist of ASCII letters and the bytes of non-ASCII characters.
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_PARTIAL_COUNTS_SCHEMA = (
    "lang string, term string, documents long, occurrences long,"
    " by_source array<struct<source: string, occurrences: long>>"
)


@dataclass(frozen=True)
class TermCounts:
    """Counts of the frequent terms. Within a language, each digest identifies exactly one term.

    Attributes:
        vocabulary: ``lang``, ``digest``, ``term``, and its ``documents`` and ``occurrences`` counts.
        by_source: ``lang``, ``source``, ``digest``, the term's ``occurrences`` in that source
            (non-zero only), and its language-wide total ``in_language``.
    """

    vocabulary: DataFrame
    by_source: DataFrame


def count_terms(
    texts: DataFrame, min_documents: int, digest_bits: int = DIGEST_BITS
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` rows of their language.

    ``texts`` needs non-null ``lang``, ``source`` and ``text``. ``digest_bits`` does not affect counts.
    """
    work_dir = new_work_folder(texts.sparkSession, "terms")
    partial_counts = limit_arrow_batch_size(texts).mapInArrow(
        _count_terms_in_batches, _PARTIAL_COUNTS_SCHEMA
    )
    partial_counts = partial_counts.withColumn("digest", _term_digest(0, digest_bits))
    for attempt in itertools.count(1):
        partial_counts = write_pass(partial_counts, f"{work_dir}/tallies-{attempt}")
        frequent_df = _filter_frequent_digests(partial_counts, min_documents)
        vocabulary = write_pass(
            _aggregate_by_digest(frequent_df), f"{work_dir}/vocabulary-{attempt}"
        )
        collisions = vocabulary.filter("collides")
        if collisions.isEmpty():
            break
        partial_counts = _split(
            partial_counts, collisions, _term_digest(attempt, digest_bits)
        )

    by_source = (
        frequent_df.select(*TERM_KEY, "in_language", inline("by_source"))
        .groupBy("lang", "source", "digest", "in_language")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    counts = write_pass(by_source, f"{work_dir}/counts")
    return TermCounts(
        vocabulary.select(*TERM_KEY, "term", "documents", "occurrences"), counts
    )


def _term_digest(attempt: int, initial_bits: int) -> Column:
    """Hash ``term`` with a per-attempt seed, adding 8 bits per retry up to ``DIGEST_BITS``."""
    unused_bits = max(0, DIGEST_BITS - initial_bits - 8 * attempt)
    return shiftrightunsigned(xxhash64(lit(attempt), "term"), unused_bits)


def _split(tallies: DataFrame, collisions: DataFrame, new_digest: Column) -> DataFrame:
    min_terms = collisions.select(*TERM_KEY, "count", col("term").alias("keeper"))
    joined_df = broadcast_or_salted_join(
        tallies, min_terms, TERM_KEY, "by_source", "left"
    )
    digest = when(col("term") != col("keeper"), new_digest).otherwise(col("digest"))
    return joined_df.withColumn("digest", digest).select(tallies.columns)


def _filter_frequent_digests(tallies: DataFrame, min_documents: int) -> DataFrame:
    totals = tallies.groupBy(TERM_KEY).agg(
        (F.sum("documents") >= min_documents).alias("frequent"),
        F.sum("occurrences").alias("in_language"),
        count("*").alias("count"),
    )
    return broadcast_or_salted_join(
        tallies, totals.filter("frequent").drop("frequent"), TERM_KEY, "by_source"
    )


def _aggregate_by_digest(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(TERM_KEY).agg(
        F.min("term").alias("term"),
        (F.min("term") != F.max("term")).alias("collides"),
        F.sum("documents").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("count"),
    )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        languages = table["lang"].combine_chunks().dictionary_encode()
        codes = languages.indices.to_numpy()
        indices_by_language = np.split(
            np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
        )
        for language, row_indices in zip(languages.dictionary, indices_by_language):
            partial_counts = _compute_partial_counts(table.take(row_indices))
            yield partial_counts.add_column(
                0, "lang", pa.repeat(language, len(partial_counts))
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Merge batches into tables of about ``COUNT_BATCH_BYTES``, so tasks emit fewer partial counts."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffered)
            >= COUNT_BATCH_BYTES
        ):
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_partial_counts(rows: pa.Table) -> pa.RecordBatch:
    """Return one row of counts per distinct term. Terms are compared by bytes, not by digest."""
    chunks = [
        _tokenize(rows["text"][row_slice]) for row_slice in arrays.slices(rows["text"])
    ]
    encoded_terms = pa.concat_arrays([terms for terms, _ in chunks]).dictionary_encode()
    row_ids = arrays.segment_ids(
        arrays.lengths_to_offsets(np.concatenate([counts for _, counts in chunks]))
    )
    term_ids = encoded_terms.indices.to_numpy().astype(np.int64)
    sources = rows["source"].combine_chunks().dictionary_encode()

    term_source_keys, counts = np.unique(
        term_ids << 32 | sources.indices.to_numpy()[row_ids], return_counts=True
    )
    source_counts = {
        "source": sources.dictionary.take(term_source_keys & 0xFFFFFFFF),
        "occurrences": counts,
    }
    offsets = arrays.lengths_to_offsets(np.bincount(term_source_keys >> 32)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "term": encoded_terms.dictionary.cast(pa.string()),
            "documents": np.bincount(arrays.distinct(term_ids << 32 | row_ids) >> 32),
            "occurrences": np.bincount(term_ids),
            "by_source": pa.ListArray.from_arrays(
                offsets, pa.record_batch(source_counts).to_struct_array()
            ),
        }
    )


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the number of terms in each text."""
    words = arrays.TokenizedTexts.of(texts, _IS_TERM_BYTE)
    data = np.frombuffer(words.data, np.uint8)
    terms = arrays.binary_array(
        data[_IS_TERM_BYTE.take(data)], arrays.lengths_to_offsets(words.lengths)
    )
    return terms, np.diff(words.offsets)
