"""NumPy views of Arrow text columns, for vectorised batch processing without per-word loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array delimited by ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = utf8_buffers(texts)[1]
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each word sequence's hash with the hash of its next word."""
    return mix64(hashes * _HASH_MULTIPLIER + next_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``. ``starts`` holds byte positions in
    the concatenated texts.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        data, text_offsets = utf8_buffers(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = word_bytes.take(data)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        padded = data.tobytes().lower() + bytes(8)
        return cls(padded, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        hashes = self.stem_hashes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            block_counts = (self.lengths[long_words] - 1) // 8
            block_offsets = 8 * concat_ranges(np.ones_like(long_words), block_counts)
            word_idx = np.repeat(long_words, block_counts)
            block_hashes = self._load(
                self.starts[word_idx] + block_offsets,
                self.lengths[word_idx] - block_offsets,
            )
            positional_hashes = mix64(
                block_hashes + block_offsets.astype(np.uint64) * _HASH_MULTIPLIER
            )
            hashes[long_words] += np.add.reduceat(
                positional_hashes, lengths_to_offsets(block_counts)[:-1]
            )
        return hashes

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word, where ``size`` is at most 8."""
        return self._load(self.starts, np.minimum(self.lengths, size))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = np.minimum(lengths, 8)
        return mix64(
            (uint64_windows[starts] & _LOW_BYTE_MASKS[lengths])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
