"""Tests for BPE parity with the reference tokenizer libraries and for encode/decode round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlytics.llm import arrays, bpe, queries
from barlytics.llm.vocabulary import SPLIT_PATTERN, Vocabulary, get_tokenizer_path
from barlytics.llm.word_splitting import find_word_offsets
from tests.llm.corpus import count_row_values, documents, generate_text, run_sql

FRAGMENTS = [
    *" \n\t\r\xa0\u3000\u2028\x1c\x85\x00'.!<é世界🙂²٣",
    *[
        "  ",
        "a",
        "aaa",
        "the",
        "The",
        "ing",
        "'s",
        "'ll",
        "'S",
        "123",
        "...",
        "<|endoftext|>",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=30
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@given(
    st.lists(
        st.text(
            st.sampled_from("'''  \n\u3000strevmld1.") | st.characters(codec="utf-8")
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_word_splitting_matches_regex_pattern(texts):
    column = pa.array(texts, pa.string())
    words = arrays.binary_array(
        arrays.utf8_buffers(column)[0], find_word_offsets(column)
    )
    matches = [word for text in texts for word in regex.findall(SPLIT_PATTERN, text)]
    assert words.cast(pa.large_string()).to_pylist() == matches


def test_contractions_and_special_tokens_do_not_cross_text_boundaries():
    column = pa.array(["we'", "re  <s><s>>'re<", None, "s> 's"])
    words = arrays.binary_array(
        arrays.utf8_buffers(column)[0], find_word_offsets(column, ("<s>", "<s>>"))
    )
    assert b"|".join(words.to_pylist()) == b"we|'|re|  |<s>|<s>>|'re|<|s|>| '|s"


def test_rank_file_encoding_matches_tiktoken(vocabulary, library):
    @given(TEXTS)
    @settings(deadline=None, max_examples=60)
    def check(texts):
        ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
        assert ids.to_pylist() == [pack_token_ids(library(text)) for text in texts]
        assert bpe.decode_ids(ids, vocabulary).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_tokenizer_file_encoding_matches_huggingface_tokenizers():
    path = get_tokenizer_path(queries.TRAINING_TOKENIZER)
    vocabulary = Vocabulary.from_tokenizer_file(path)
    tokenizer = Tokenizer.from_file(str(path))

    @given(TEXTS)
    @settings(deadline=None, max_examples=60)
    def check(texts):
        ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        assert ids == [pack_token_ids(encoding.ids) for encoding in encodings]

    check()


def test_merges_match_tiktoken_on_random_token_sequences(vocabulary, library):
    tokens = np.array(vocabulary.tokens.to_pylist(), object)
    sequences = np.random.default_rng(0).choice(tokens, (1_500, 4))
    texts = [
        b"".join(sequence).decode(errors="ignore").replace(" ", "")
        for sequence in sequences
    ]
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == [pack_token_ids(library(text)) for text in texts]


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "SHARD_BYTES", 1_000)
    texts = [None, "", " ", "a" * 20_001, "=" * 5_000, generate_text(150_000, 1)]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    encoded = bpe.encode(documents(spark, rows), vocabulary)
    assert [tuple(row) for row in encoded.collect()] == [
        (doc_id, pack_token_ids(ids), len(ids))
        for doc_id, text in rows
        for ids in [library(text or "")]
    ]
    decoded = bpe.decode(encoded, vocabulary).collect()
    assert list(map(tuple, decoded)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_tokenizer_file(get_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library(text)
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    rows = run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pylist()
    actual = count_row_values(queries.token_round_trip(spark, sample_dir), "*")
    assert sorted(actual.elements()) == sorted(
        build_expected_row(**row) for row in rows
    )
