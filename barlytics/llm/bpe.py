"""Byte-level BPE encoding and decoding. Encoding replays the merges over a whole corpus shard.

Each task concatenates the distinct words in its shard and indexes every adjacent token pair by the
merge that applies to it. Merges are then applied in rank order. Each merge rewrites all of its
positions across all words at once, and indexes only the new pairs formed with neighbouring tokens.
Each text is reassembled from the token ids of its words, so no shuffle is needed.

Ids are stored in ``token_ids``, a binary column of little-endian unsigned 32-bit integers, which
is the format that training data loaders read.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8

from barlytics.llm import arrays
from barlytics.llm.documents import limit_arrow_batch_size, non_null_text
from barlytics.llm.vocabulary import NO_MERGE, Vocabulary
from barlytics.llm.word_splitting import find_word_offsets

SHARD_BYTES = 8 << 20
ID_TYPE = np.dtype("<u4")

_REPLAY_BYTES = 4 << 20
_INDEX_BATCH_SIZE = 1 << 18
_GAP, _ABSORBED = -1, -2
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    With ``decode_again``, the same task also decodes the ids into the binary column ``decoded``.
    Null or empty text produces no tokens. Each input row produces one output row regardless of its
    id, and a text larger than the shard size gets its own shard. Empty input gives an empty result.
    """

    def encode_shard(shard: pa.RecordBatch) -> dict:
        ids = encode_texts(shard["text"], vocabulary)
        decoded = {"decoded": decode_ids(ids, vocabulary)} if decode_again else {}
        return {"doc_id": shard["doc_id"], "token_ids": ids, **decoded}

    schema = "doc_id long, token_ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    encoded = map_shards(select_valid_texts(documents), "text", encode_shard, schema)
    return encoded.withColumn(
        "n_tokens", (length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the binary column ``decoded``.

    Null ids decode to empty bytes, and an out-of-vocabulary id raises an error. The result is
    binary because a truncated sequence may end in the middle of a character.
    """

    def decode_shard(shard: pa.RecordBatch) -> dict:
        return {
            "doc_id": shard["doc_id"],
            "decoded": decode_ids(shard["token_ids"], vocabulary),
        }

    rows = encoded.select(col("doc_id").cast("long"), "token_ids")
    return map_shards(rows, "token_ids", decode_shard, "doc_id long, decoded binary")


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(non_null_text()).alias("text")
    return documents.select(col("doc_id").cast("long"), text)


def map_shards(
    rows: DataFrame,
    size_col: str,
    columns: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Split rows into shards of up to ``SHARD_BYTES`` of ``size_col``; map each with ``columns``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in arrays.slices(batch[size_col], SHARD_BYTES):
                yield pa.record_batch(columns(batch[shard]))
                pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(rows).mapInArrow(process_batches, schema)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text in a shard as packed token ids."""
    data, text_offsets = arrays.utf8_buffers(texts)
    is_split = _find_safe_splits(data, text_offsets, vocabulary.specials)
    is_split[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_split)
    chunks = arrays.binary_array(data, chunk_offsets).dictionary_encode()
    words, chunk_word_offsets = _pretokenize(chunks.dictionary, vocabulary.specials)
    word_token_ids = _encode_words(words.dictionary, vocabulary)
    chunk_token_ids = _concatenate(word_token_ids, words.indices, chunk_word_offsets)
    return _concatenate(
        chunk_token_ids, chunks.indices, chunk_offsets.searchsorted(text_offsets)
    )


def decode_ids(packed_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of packed token ids to bytes."""
    data, offsets = arrays.utf8_buffers(packed_ids)
    return _concatenate(
        vocabulary.tokens, data.view(ID_TYPE), offsets // ID_TYPE.itemsize
    )


def _concatenate(
    parts: pa.Array, chosen: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``parts`` at the ``chosen`` indices and concatenate each ``offsets`` segment."""
    data, part_offsets = arrays.utf8_buffers(parts.take(chosen))
    return arrays.binary_array(data, part_offsets[offsets])


def _find_safe_splits(
    data: np.ndarray, text_offsets: np.ndarray, specials: tuple[str, ...]
) -> np.ndarray:
    """Return a mask of positions where the split pattern always splits, whatever precedes them.

    These are the positions before a space that is followed by neither whitespace nor a special
    token. Splitting there means the pattern only has to run once per distinct chunk.
    """
    is_word_start = np.ones(256, bool)
    is_word_start[
        [*_WHITESPACE_LEAD_BYTES, *(special.encode()[0] for special in specials)]
    ] = False
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_positions] = is_word_start[data[1:][space_positions]]
    is_split[0] = is_split[text_offsets - 1] = False
    return is_split


def _pretokenize(
    chunks: pa.Array, specials: tuple[str, ...]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split chunks into special tokens and pattern matches; also return each chunk's word offset."""
    data, chunk_offsets = arrays.utf8_buffers(chunks)
    word_offsets = find_word_offsets(chunks, specials)
    return arrays.binary_array(
        data, word_offsets
    ).dictionary_encode(), word_offsets.searchsorted(chunk_offsets)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word as packed token ids. A word in the vocabulary maps to its single token."""
    vocab_size = len(vocabulary.tokens)
    vocab_ids = np.arange(vocab_size, dtype=ID_TYPE)
    parts = [
        arrays.binary_array(vocab_ids, np.arange(vocab_size + 1) * ID_TYPE.itemsize)
    ]
    for rows in arrays.slices(words, _REPLAY_BYTES):
        parts.append(MergeReplay(words[rows], vocabulary).run())
    exact_match_ids = pc.index_in(words, vocabulary.tokens).cast(pa.int64())
    return pa.concat_arrays(parts).take(
        pc.coalesce(exact_match_ids, vocab_size + np.arange(len(words)))
    )


class _MergeLookup:
    """Direct-indexed lookup of the merges between a token and its neighbours on one side."""

    def __init__(
        self, tokens: np.ndarray, partners: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        order = np.argsort(tokens)
        self._partners = partners[order]
        self._merged = vocabulary.merged[order]
        self._offsets = arrays.lengths_to_offsets(
            np.bincount(tokens, minlength=len(vocabulary.tokens))
        )
        # The extra last slot is read by the word separator, _GAP, which indexes it as -1.
        self._row = np.full(len(vocabulary.tokens) + 1, NO_MERGE, np.int32)

    def merges(self, token: int, neighbours: np.ndarray) -> np.ndarray:
        """Return the merged id of ``token`` with each of its ``neighbours``, or ``NO_MERGE``."""
        token_slice = slice(self._offsets[token], self._offsets[token + 1])
        self._row[self._partners[token_slice]] = self._merged[token_slice]
        merged_ids = self._row.take(neighbours)
        self._row[self._partners[token_slice]] = NO_MERGE
        return merged_ids


class MergeReplay:
    """Applies BPE merges to many words using one linked list and a merge-to-positions index."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = arrays.utf8_buffers(words)
        left, right = np.divmod(vocabulary.pairs[:-1], len(vocabulary.tokens))
        self._to_right = _MergeLookup(left, right, vocabulary)
        self._to_left = _MergeLookup(right, left, vocabulary)
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, _GAP)
        size = len(self._tokens)
        self._next = np.arange(1, size + 1, dtype=np.int32)
        self._previous = np.arange(-1, size - 1, dtype=np.int32)

        byte_pair_merges = vocabulary.merge_of(
            vocabulary.byte_ids[:, None], vocabulary.byte_ids
        )
        self._merge_at = np.insert(
            byte_pair_merges[data, np.roll(data, -1)], offsets, NO_MERGE
        )
        self._merge_at[:-1][self._tokens[1:] == _GAP] = NO_MERGE
        self._positions: dict[int, bytearray] = {}
        self._due: list[int] = []
        for start in range(0, size, _INDEX_BATCH_SIZE):
            merges = self._merge_at[start : start + _INDEX_BATCH_SIZE]
            self._index(np.arange(start, start + len(merges)), merges)

    def run(self) -> pa.Array:
        """Apply every merge in rank order, and return the packed token ids of each word."""
        while self._due:
            merge = heapq.heappop(self._due)
            candidates = np.frombuffer(self._positions.pop(merge), np.int32)
            valid_positions = candidates[self._merge_at.take(candidates) == merge]
            if len(valid_positions):
                self._apply(merge, arrays.distinct(valid_positions).astype(np.intp))
        remaining = self._tokens[self._tokens != _ABSORBED]
        gaps = np.flatnonzero(remaining == _GAP)
        offsets = (gaps - np.arange(len(gaps))) * ID_TYPE.itemsize
        return arrays.binary_array(
            remaining[remaining != _GAP].astype(ID_TYPE), offsets
        )

    def _apply(self, merge: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions].astype(np.intp)
        overlaps = right_positions[:-1] == positions[1:]
        if overlaps.any():
            # In a run such as "aaaa", merge every other pair, starting from the left.
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            should_merge = (indices - run_start) % 2 == 0
            positions = positions[should_merge]
            right_positions = right_positions[should_merge]
        following = self._next[right_positions].astype(np.intp)
        self._tokens[positions], self._tokens[right_positions] = merge, _ABSORBED
        self._merge_at[right_positions] = NO_MERGE
        self._next[positions], self._previous[following] = following, positions

        preceding = self._previous[positions].astype(np.intp)
        left_merges = self._to_left.merges(merge, self._tokens[preceding])
        right_merges = self._to_right.merges(merge, self._tokens[following])
        affected = np.concatenate([preceding, positions])
        merges = np.concatenate([left_merges, right_merges])
        self._merge_at[affected] = merges
        self._index(affected, merges)

    def _index(self, positions: np.ndarray, merges: np.ndarray) -> None:
        """Index each position by the merge that applies to its token and the next one."""
        entries = np.sort(
            (merges.astype(np.int64) << 32 | positions).compress(merges != NO_MERGE)
        )
        if not len(entries):
            return
        merges = entries >> 32
        packed = entries.astype(np.int32).data
        starts = [0, *((merges[1:] != merges[:-1]).nonzero()[0] + 1).tolist()]
        for merge, start, stop in zip(
            merges[starts].tolist(), starts, [*starts[1:], len(packed)]
        ):
            if merge not in self._positions:
                self._positions[merge] = bytearray()
                heapq.heappush(self._due, merge)
            self._positions[merge] += packed[start:stop]
