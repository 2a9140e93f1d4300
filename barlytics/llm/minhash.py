"""Shingle sets, MinHash signatures, and the inverted-index join within one tile of documents."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from barlytics.llm import arrays


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and false-negative bound for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. A pair exactly at the threshold is missed with probability at most
    ``miss_chance``; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be 1 to 100, and shingle_words at least 1")
        if self.min_matches < 1:
            raise ValueError("too few coordinates for this similarity and miss_chance")

    @property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        size = self.coordinates
        p_match = self.percent / 100
        pmf = (
            math.comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
            for n in range(size)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, sorted."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the set of ``width``-word shingles for each text.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words = arrays.TokenizedTexts.of(texts)
        hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
        starts = words.offsets[:-1]
        counts = np.diff(words.offsets)
        shingles = np.zeros(len(hashes) - width, np.uint64)
        for position in range(width):
            short_text_starts = starts[(counts > 0) & (counts <= position)]
            extended = arrays.extend_hash(shingles, hashes[position : position - width])
            extended[short_text_starts] = shingles[short_text_starts]
            shingles = extended
        stops = starts + np.maximum(counts - width + 1, counts > 0)
        sets = [
            arrays.distinct(shingles[start:stop]) for start, stop in zip(starts, stops)
        ]
        return cls(
            np.concatenate(sets),
            arrays.lengths_to_offsets(np.array(list(map(len, sets)))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, as two columns. Equal sets get equal values."""
        sums = np.zeros((len(self.sizes), 2), np.uint64)
        non_empty = self.sizes > 0
        for column, values in enumerate((self.hashes, arrays.mix64(self.hashes))):
            sums[non_empty, column] = np.add.reduceat(
                values, self.offsets[:-1][non_empty]
            )
        return sums

    def signatures(self, coordinates: int) -> np.ndarray:
        """Return one signature row per non-empty set, with a 64-bit coordinate-value pair per column.

        Each coordinate orders the shingles by a cheap 32-bit permutation. Its value is the full
        hash of the minimum shingle, so unrelated texts do not collide in a corpus of billions.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        seeds = arrays.mix64(np.arange(1, coordinates + 1, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | np.uint32(1)
        inverses = np.array(
            [pow(int(factor), -1, 1 << 32) for factor in factors], np.uint32
        )
        hashes32 = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors], 1
        )
        sorted_keys = arrays.segment_ids(self.offsets) << 32 | hashes32
        min_indices = np.searchsorted(
            sorted_keys, non_empty[:, None] << 32 | min_hashes * inverses
        )
        return (self.hashes[min_indices] ^ seeds).view(np.int64)


def link_tile(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Link the near duplicates within a tile and return a ``node``, ``root`` forest.

    ``tile`` has the columns ``root``, ``signature``, ``prefix`` and ``text``. Rows that share a
    root are already connected. For each document, this merges the posting lists of its prefix,
    skips candidates in the same component, counts signature collisions with the rest, and verifies
    them in descending order of collisions. The result maps each input root to the root of the
    earliest row it is now connected to.
    """
    overlap_counter = _OverlapCounter(
        ShingleSets.of(tile["text"], similarity.shingle_words)
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    roots = tile["root"].to_numpy()
    _, first_rows, inverse = np.unique(roots, return_index=True, return_inverse=True)
    components = first_rows[inverse]
    min_matches = similarity.min_matches

    for row, candidates in _iter_candidates(tile["prefix"].to_pylist()):
        candidates = candidates[components[candidates] != components[row]]
        matches = (signatures[candidates] == signatures[row]).sum(axis=1)
        candidates = candidates[np.argsort(-matches)][: np.sum(matches >= min_matches)]
        batch_size = 4
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            linked = batch[overlap_counter.reach(row, batch, similarity.percent)]
            if len(linked):
                to_merge = components[np.append(linked, row)]
                components[np.isin(components, to_merge)] = to_merge.min()
                candidates = candidates[components[candidates] != components[row]]
            batch_size *= 16

    merged_rows = first_rows[components[first_rows] != first_rows]
    return pa.table(
        {"node": roots[merged_rows], "root": roots[components[merged_rows]]}
    )


def _iter_candidates(prefixes: list[list[int]]):
    """Yield each row with the earlier rows that share a posting list with it. Lists are bitsets."""
    postings = defaultdict(int)
    for row, prefix in enumerate(prefixes):
        merged = 0
        for token in prefix:
            merged |= postings[token]
            postings[token] |= 1 << row
        if merged:
            bits = np.frombuffer(merged.to_bytes(row // 8 + 1, "little"), np.uint8)
            yield row, np.flatnonzero(np.unpackbits(bits, bitorder="little"))


class _OverlapCounter:
    """Computes the exact overlap between one shingle set and many others."""

    def __init__(self, sets: ShingleSets) -> None:
        self._starts = sets.offsets
        self._sizes = sets.sizes
        shingles, self._codes = np.unique(sets.hashes, return_inverse=True)
        self._holder = np.full(len(shingles), -1, np.int32)

    def reach(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of the candidates with Jaccard similarity to ``row`` >= ``percent``."""
        self._holder[self._codes[self._starts[row] : self._starts[row + 1]]] = row
        sizes = self._sizes[candidates]
        is_shared = (
            self._holder[
                self._codes[arrays.concat_ranges(self._starts[candidates], sizes)]
            ]
            == row
        )
        n_shared = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * n_shared >= percent * (self._sizes[row] + sizes - n_shared)
