"""Document-level features that distinguish prose from lists, noise, repetition and gibberish.

Surface features are character and word statistics. Byte trigram features are a hashed frequency
profile and the fraction of trigrams that are not known from good text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barlytics.llm import arrays

TRIGRAM_HASH_SIZE = 1 << 18
PROFILE_BUCKETS = 64
# Count repeated bigrams only within windows of this size, or any long text would look repetitive.
REPETITION_WINDOW_WORDS = 256
# Good text also has unknown trigrams, from names and rare words, so only the excess over this counts.
UNKNOWN_TRIGRAM_TOLERANCE = 0.1

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
    "line_breaks": "\n",
}
_BYTE_CLASS_MASK = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)
_IS_SYMBOL = _BYTE_CLASS_MASK[:, list(_CHARACTER_CLASSES).index("symbols")]
_WORD_FEATURES = (
    "symbol_endings",
    "echoed_words",
    "echoed_pairs",
    "short_words",
    "long_words",
)

SURFACE_FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES, "brevity")
PROFILE_FEATURES = tuple(f"trigrams_{bucket}" for bucket in range(PROFILE_BUCKETS))
UNKNOWN_TRIGRAM_FEATURE = "unfamiliar_trigrams"
FEATURE_NAMES = (*SURFACE_FEATURES, UNKNOWN_TRIGRAM_FEATURE, *PROFILE_FEATURES)


def extract_features(texts: pa.Array, known_trigrams: np.ndarray) -> np.ndarray:
    """Return one row per text with the features in ``FEATURE_NAMES``, each in the range [0, 1].

    ``known_trigrams`` is a boolean mask of the trigram hashes used by good text. Most ratios are
    square-root transformed to separate partly noisy texts from clean ones. Brevity is 1 only for a
    text without words.
    """
    return np.column_stack(
        [
            _extract_surface_features(texts),
            _extract_trigram_features(texts, known_trigrams),
        ]
    )


def hash_trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array per text with the hash bucket of each of its byte trigrams."""
    data, offsets = arrays.utf8_buffers(texts)
    data_u32 = data.astype(np.uint32)
    hashes = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]) * np.uint32(
        0x9E3779B1
    )
    buckets = hashes // np.uint32(2**32 // TRIGRAM_HASH_SIZE)
    return (
        buckets[start : max(start, stop - 2)]
        for start, stop in pairwise(offsets.tolist())
    )


def _extract_surface_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.utf8_buffers(texts)
    histograms = [
        np.bincount(data[start:stop], minlength=256)
        for start, stop in pairwise(offsets)
    ]
    byte_ratios = (
        np.array(histograms, float)
        @ _BYTE_CLASS_MASK
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = arrays.TokenizedTexts.of(texts)
    word_counts = np.diff(words.offsets)
    row_ids = arrays.segment_ids(words.offsets)
    hashes = words.hashes()
    has_next = row_ids[:-1] == row_ids[1:]
    window_ids = (
        np.arange(len(row_ids)) - words.offsets[row_ids]
    ) // REPETITION_WINDOW_WORDS
    bigrams = arrays.extend_hash(
        (hashes + window_ids.astype(np.uint64))[:-1], hashes[1:]
    )
    bigrams = np.sort(
        (row_ids[1:] << 40 | (bigrams >> np.uint64(24)).astype(np.int64))[has_next]
    )
    matched_row_ids = (
        row_ids[_IS_SYMBOL[data[words.starts + words.lengths - 1]]],
        row_ids[1:][has_next & (hashes[:-1] == hashes[1:])],
        bigrams[1:][bigrams[:-1] == bigrams[1:]] >> 40,
        row_ids[words.lengths <= 3],
        row_ids[words.lengths > 24],
    )
    word_ratios = [
        np.bincount(ids, minlength=len(texts)) / np.maximum(word_counts, 1)
        for ids in matched_row_ids
    ]
    return np.column_stack(
        [np.sqrt(byte_ratios), *np.sqrt(word_ratios), 1 / (word_counts + 1)]
    )


def _extract_trigram_features(
    texts: pa.Array, known_trigrams: np.ndarray
) -> np.ndarray:
    counts = np.zeros((len(texts), 1 + PROFILE_BUCKETS))
    for row, trigram_hashes in zip(counts, hash_trigrams(texts)):
        row[0] = len(trigram_hashes) - np.count_nonzero(
            known_trigrams.take(trigram_hashes)
        )
        row[1:] = np.bincount(
            trigram_hashes & (PROFILE_BUCKETS - 1), minlength=PROFILE_BUCKETS
        )
    ratios = counts / np.maximum(counts[:, 1:].sum(axis=1, keepdims=True), 1)
    excess_unknown = np.maximum(ratios[:, 0] - UNKNOWN_TRIGRAM_TOLERANCE, 0)
    return np.column_stack([excess_unknown, np.sqrt(ratios[:, 1:])])
