"""Test fingerprints against a byte-by-byte reference, and similarity scores on edited text."""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barlytics.llm.fingerprints import (
    MAX_PIECES,
    compare_fingerprints,
    fingerprint,
    fingerprint_bytes,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpus import documents, generate_text

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def reference_fingerprint(text: str | None) -> str:
    data = (text or "").encode()
    window = 0
    rolling_hashes = []
    for byte in data:
        window = window >> 8 | byte << 56
        value = window >> 8 << 8 | 1
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        rolling_hashes.append(value ^ value >> 31)

    def compute_signature(block_size: int) -> str:
        signature, chunk_hash = "", 0
        for position, value in enumerate(rolling_hashes, 1):
            chunk_hash += value
            if value < 2**64 // block_size or position == len(data):
                signature = signature + BASE64_ALPHABET[chunk_hash % 64]
                chunk_hash = 0
        return signature

    block_size = 2
    while block_size * 96 <= len(data):
        block_size *= 2
    while len(compute_signature(block_size)) < 8 and block_size > 2:
        block_size //= 2
    while len(compute_signature(block_size)) > 192:
        block_size *= 2
    checksum = hashlib.sha256(data).hexdigest()[:16]
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}:{checksum}"


def reference_similarity(left: str, right: str) -> float:
    def parse_signatures(digest: str) -> dict[int, str]:
        block_size, fine, coarse, _ = digest.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    def levenshtein_similarity(a: str, b: str) -> float:
        row = list(range(len(b) + 1))
        for char_a in a:
            prev_row, row = row, [row[0] + 1]
            for j, char_b in enumerate(b):
                row.append(
                    min(
                        row[j] + 1,
                        prev_row[j + 1] + 1,
                        prev_row[j] + (char_a != char_b),
                    )
                )
        max_length = max(len(a), len(b))
        return (max_length - row[-1]) / max(max_length + 1, 8)

    a = parse_signatures(left)
    b = parse_signatures(right)
    return max(
        [
            float(left == right),
            *(levenshtein_similarity(a[size], b[size]) for size in a if size in b),
        ]
    )


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    pairs_df = spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*pairs))), ["a", "b"])
    )
    scores_df = pairs_df.select(likeness(fingerprint(col("a")), fingerprint(col("b"))))
    return [row[0] for row in scores_df.collect()]


@given(st.text(max_size=400), st.integers(1, 30))
@example(generate_text(25_000, 1), 1)
@example("a", 2**16)
@example("abc ", 40_000)
@settings(deadline=None, max_examples=60)
def test_fingerprint_matches_reference(text, repeats):
    digest = fingerprint_bytes((text * repeats).encode())
    assert digest == reference_fingerprint(text * repeats)
    assert len(digest.split(":")[1]) <= MAX_PIECES


def test_fingerprints_full_text_of_edge_case_rows(spark):
    long_text = generate_text(400_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "!"),
        (None, "é"),
        *[(5, "twice")] * 2,
    ]
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert actual == [
        (doc_id, fingerprint_bytes((text or "").encode())) for doc_id, text in rows
    ]
    assert actual[0].fingerprint == actual[1].fingerprint
    assert actual[2].fingerprint != actual[3].fingerprint
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_uses_edit_distance_at_shared_block_size(spark):
    text = generate_text(3_000, 1)
    prefixes = [text[:length] for length in (9_000, 5_000, 900, 1, 0)]
    texts = [text, *prefixes, text * 2, generate_text(3_000, 2), None]
    pairs = [(a, b) for a in texts for b in texts]
    expected = [
        reference_similarity(*(fingerprint_bytes((t or "").encode()) for t in p))
        for p in pairs
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(expected)


def test_similarity_tracks_fraction_of_unchanged_text(spark):
    pairs = []
    for seed in range(40):
        text, other = generate_text(100 + 150 * seed, seed), generate_text(
            200 + 150 * seed, 100 + seed
        )
        half = len(text) // 2
        variants = (
            f"A new opening. {text}",
            text[:half] + other[:half],
            other[: len(text)],
        )
        pairs += [(text, variant) for variant in variants]
    scores = compute_similarities(spark, pairs)
    assert all(0.85 < score < 1 for score in scores[0::3])
    assert all(0.3 < score < 0.7 for score in scores[1::3])
    assert all(score < 0.2 for score in scores[2::3])


def test_compares_snapshots_by_doc_id(spark):
    text = generate_text(500, 1)
    old_rows = [(1, text), (1, text), (2, text), (3, "gone"), (None, "x")]
    new_rows = [(1, text), (2, text.replace(".", "!", 1)), (4, "new")]
    snapshots = (
        fingerprint_documents(documents(spark, rows)) for rows in (old_rows, new_rows)
    )
    actual = dict(compare_fingerprints(*snapshots).collect())
    assert actual == {1: 1, 2: pytest.approx(0.95, abs=0.04), 3: None, 4: None}
