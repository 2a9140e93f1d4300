"""Fuzzy text fingerprints based on context-triggered piecewise hashing.

See Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006).
A rolling hash over the last seven bytes ends a piece wherever it falls below a threshold, which
happens once per *block size* on average. Boundaries are therefore content-defined, and an edit
changes only the pieces that it touches. Each piece is hashed to one character of a signature.

The fingerprint format is ``block size:signature:signature at twice that size:checksum``. Two
fingerprints are compared by the edit distance of their signatures at a common block size.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    split,
    when,
)

from barlytics.llm import arrays
from barlytics.llm.documents import limit_arrow_batch_size, let, non_null_text

WINDOW_BYTES = 7
# The block size is the power of two expected to produce up to this many pieces.
TARGET_PIECES = 96
# Repetitive text can miss the target, so its block size is adjusted to stay within these bounds.
MIN_PIECES, MAX_PIECES = 8, 192

# The standard Base64 alphabet.
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_CHUNK_BYTES = 1 << 16


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text, without a shuffle.

    Null text is treated as empty and has empty signatures. A very long text gets larger pieces,
    never a truncated signature. Duplicate rows and rows with a null id are all returned. Other
    columns are ignored regardless of name. Empty input gives an empty result.
    """
    fingerprint_col = fingerprint(non_null_text()).alias("fingerprint")
    return limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), fingerprint_col
    )


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint that depends only on the text. Null is treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint_bytes(data.as_py() or b"") for data in encoded], pa.string()
        )

    return arrow_udf(fingerprint_batch, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction of content their texts share in the same order.

    The score is 1 only for equal fingerprints, 0 if their block sizes differ by more than a factor
    of two, and null if either is null. Unrelated texts of similar length score about 0.05.
    """

    def edit_similarity(a: Column, b: Column) -> Column:
        max_length = greatest(length(a), length(b))
        # Count the checksum as one more differing character, and floor the denominator because
        # short signatures can match by chance.
        return (max_length - levenshtein(a, b)) / greatest(
            max_length + 1, lit(MIN_PIECES)
        )

    def compare_at_common_block_size(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        size_ratio = a[0].cast("long") / b[0].cast("long")
        return (
            when(a == b, 1.0)
            .when(
                size_ratio == 1,
                greatest(edit_similarity(a[1], b[1]), edit_similarity(a[2], b[2])),
            )
            .when(size_ratio == 2, edit_similarity(a[1], b[2]))
            .when(size_ratio == 0.5, edit_similarity(a[2], b[1]))
            .when(size_ratio.isNotNull(), 0.0)
        )

    return let(array(split(left, ":"), split(right, ":")), compare_at_common_block_size)


def compare_fingerprints(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Score each document's similarity between two snapshots from :func:`fingerprint_documents`.

    Returns one row per ``doc_id`` in either snapshot, with a null ``likeness`` unless it is in both.
    Rows with a null id are dropped, and a duplicated id uses its minimum fingerprint.
    """

    def deduplicate_by_id(snapshot: DataFrame, alias: str) -> DataFrame:
        rows_with_id = snapshot.dropna(subset="doc_id")
        return rows_with_id.groupBy("doc_id").agg(F.min("fingerprint").alias(alias))

    joined = deduplicate_by_id(earlier, "earlier").join(
        deduplicate_by_id(later, "later"), "doc_id", "full"
    )
    return joined.select(
        "doc_id", likeness(col("earlier"), col("later")).alias("likeness")
    )


def fingerprint_bytes(data: bytes) -> str:
    """Compute the fingerprint of one UTF-8 encoded text."""
    level = max(1, (len(data) // TARGET_PIECES).bit_length())
    fine, coarse = _compute_signatures(data, level)
    while len(fine) < MIN_PIECES and level > 1:
        level -= 1
        fine, coarse = _compute_signatures(data, level)
    while len(fine) > MAX_PIECES:
        level += 1
        fine, coarse = _compute_signatures(data, level)
    return f"{1 << level}:{fine}:{coarse}:{hashlib.sha256(data).hexdigest()[:16]}"


def _compute_signatures(data: bytes, level: int) -> tuple[str, str]:
    """Compute the signatures at block sizes of ``2 ** level`` and twice that.

    A piece's hash is the sum of its rolling hashes, so one prefix sum serves both sizes, and long
    texts can be processed in chunks. Stops early, leaving the signatures incomplete, once the
    number of pieces exceeds ``MAX_PIECES``.
    """
    padded = bytes(WINDOW_BYTES - 1) + data + bytes(8 - WINDOW_BYTES)
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    triggers, boundary_sums = np.zeros((2, 1), np.uint64)
    carry = np.uint64(0)
    for start in range(0, len(data), _CHUNK_BYTES):
        windows = uint64_view[start : start + _CHUNK_BYTES] << np.uint64(
            64 - 8 * WINDOW_BYTES
        )
        rolling_hashes = arrays.mix64(windows | np.uint64(1))
        prefix_sums = np.cumsum(rolling_hashes) + carry
        carry = prefix_sums[-1]
        if start + _CHUNK_BYTES >= len(data):
            rolling_hashes[-1] = 0
        is_boundary = rolling_hashes < 2**64 >> level
        triggers = np.append(triggers, rolling_hashes[is_boundary])
        boundary_sums = np.append(boundary_sums, prefix_sums[is_boundary])
        if len(boundary_sums) > MAX_PIECES + 1:
            break
    return _encode_signature(boundary_sums), _encode_signature(
        boundary_sums[triggers < 2**63 >> level]
    )


def _encode_signature(boundary_sums: np.ndarray) -> str:
    return (
        _BASE64_ALPHABET[np.diff(boundary_sums) % np.uint64(len(_BASE64_ALPHABET))]
        .tobytes()
        .decode()
    )
