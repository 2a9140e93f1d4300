"""Tests for word tokenization and hashing, using Python's ``split`` as the reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("aAb É\t\n\x00\x1c\xa0🙂", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_match(texts):
    tokenized = arrays.TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    assert (
        tokenized.offsets.tolist()
        == arrays.lengths_to_offsets(list(map(len, expected))).tolist()
    )
    words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_all_bytes_and_chunk_order():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    text = (
        f"{first}{second}{third} {first}{third}{second} {first * 999}x {first * 999}y"
    )
    assert len(set(arrays.TokenizedTexts.of(pa.array([text])).hashes())) == 4


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 50, "e", ""])
    assert list(arrays.slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
