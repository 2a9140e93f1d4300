"""Vectorized pre-tokenization: the word boundaries of ``SPLIT_PATTERN`` for a whole column.

The pattern matches runs of letters, numbers, whitespace or other characters. The last whitespace
character before a word is split from its run, and prefixes the word if it is a space. An apostrophe
at the start of a word forms one word with a following English contraction suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from barlytics.llm import arrays

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A character's class is the index of the capture group that it matches.
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1


def find_word_offsets(
    texts: pa.Array, special_tokens: tuple[str, ...] = ()
) -> np.ndarray:
    """Return each word's start byte offset in the concatenated texts, then the final end offset.

    The texts must be valid UTF-8. Each of the ``special_tokens`` is one word, and the text on either
    side of it is split independently.
    """
    data, text_offsets = arrays.utf8_buffers(texts)
    special_starts, special_ends = _find_special_token_spans(
        texts, text_offsets, special_tokens
    )
    is_segment_edge = np.zeros(len(data) + 1, bool)
    is_segment_edge[text_offsets] = is_segment_edge[special_starts] = is_segment_edge[
        special_ends
    ] = True
    char_classes = _classify_bytes(data)
    is_boundary = is_segment_edge.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_space = np.flatnonzero(
        (char_classes[:-1] == _WHITESPACE_CLASS)
        & is_boundary[1:-1]
        & ~is_segment_edge[1:-1]
    )
    is_boundary[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction, 1):
            positions = positions[~is_segment_edge[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(contraction)] = (
            False,
            True,
        )

    is_boundary[
        arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_token_spans(
    texts: pa.Array, text_offsets: np.ndarray, special_tokens: tuple[str, ...]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    encoded = texts.cast(pa.large_binary())
    has_special = np.zeros(len(texts), bool)
    for token in special_tokens:
        has_special |= np.asarray(pc.match_substring(encoded, token).fill_null(False))
    longest_first = sorted(map(str.encode, special_tokens), key=len, reverse=True)
    find_matches = regex.compile(b"|".join(map(regex.escape, longest_first))).finditer
    spans = [
        (text_offsets[row] + match.start(), text_offsets[row] + match.end())
        for row in np.flatnonzero(has_special)
        for match in find_matches(encoded[row].as_py())
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character that it belongs to."""
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup_points = [*range(256), *arrays.distinct(code_points).tolist()]
    class_lookup = np.zeros(max(lookup_points) + 1, np.uint8)
    match = regex.compile(_CHAR_CLASS_PATTERN).match
    class_lookup[lookup_points] = [
        match(chr(code_point)).lastindex for code_point in lookup_points
    ]
    char_classes = class_lookup[data]
    char_classes[non_ascii] = class_lookup[code_points][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10
