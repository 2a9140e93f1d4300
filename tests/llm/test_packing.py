"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlytics.llm import packing, packing_plan, queries
from barlytics.llm.packing_plan import PackingPattern, count_sequences, plan_sequences
from barlytics.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import count_row_values, documents, run_sql

SINGLE_BYTE_VOCABULARY = Vocabulary.from_ranks(
    {bytes([byte]): byte for byte in range(256)}
)


def assert_gapless(pieces, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**11)), st.integers(1, 20))
@settings(deadline=None)
def test_plan_places_every_piece_exactly_once(counts, num_groups):
    placed_counts = Counter()
    for num_sequences, lengths in plan_sequences(counts, 64, num_groups):
        assert num_sequences > 0 and 0 < sum(lengths) <= 64
        for length in lengths:
            placed_counts[length] += num_sequences
    assert placed_counts == counts


def test_linear_grouping_rounds_up_within_equal_size_groups():
    queues = packing_plan.round_up_in_groups({90: 1, 80: 3, 70: 1, 60: 4}, groups=3)
    assert {size: list(queue) for size, queue in queues.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


def test_plan_finds_optimum_missed_by_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert count_sequences(packing_plan.best_fit_decreasing([], counts, 100)) == 1_100
    assert count_sequences(plan_sequences(counts, 100, small_share=0.2)) == 900


def test_rounding_slack_carries_over_to_next_slot():
    counts = {60: 1, 55: 1, 45: 1, 40: 1, 5: 1}
    patterns, unplaced = packing_plan.fill_configurations(
        [PackingPattern(2, (40, 60))], counts, 100
    )
    assert (patterns, unplaced) == (
        [PackingPattern(1, (60, 40)), PackingPattern(1, (55, 45))],
        {5: 1},
    )


def test_plan_outperforms_best_fit_for_pieces_near_one_third_capacity():
    counts = Counter(np.random.default_rng(0).integers(513, 1_000, 20_000).tolist())
    best_fit_count = count_sequences(packing_plan.best_fit_decreasing([], counts, 2048))
    assert count_sequences(plan_sequences(counts, 2048)) < 0.94 * best_fit_count


def brute_force_min_sequences(
    lengths: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    """Return the minimum sequence count by trying every placement of every piece."""
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    next_states = {
        tuple(sorted((*free_space[:i], available - length, *free_space[i + 1 :])))
        for i, available in enumerate((*free_space, capacity))
        if available >= length
    }
    return min(
        brute_force_min_sequences(rest, state, capacity) for state in next_states
    )


def test_small_plans_are_within_one_sequence_of_optimum():
    optimality_gaps = Counter()
    for lengths in np.random.default_rng(0).integers(8, 45, (200, 8)).tolist():
        optimum = brute_force_min_sequences(sorted(lengths, reverse=True), (), 64)
        optimality_gaps[
            count_sequences(plan_sequences(Counter(lengths), 64)) - optimum
        ] += 1
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 190


def test_logs_optimality_gap_when_pivot_limit_is_reached(monkeypatch, caplog):
    monkeypatch.setattr(packing_plan, "_PIVOTS_PER_SIZE", 0)
    plan_sequences({60: 10, 40: 10}, 100)
    assert "at most 50.00% above" in caplog.text


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 30_000).astype(int) % 2048 + 1
    counts = {length: n * 10**5 for length, n in Counter(lengths.tolist()).items()}
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 4 * 2048
    assert count_sequences(plan) <= 1.001 * lengths.sum() * 10**5 / 2048


def test_edge_case_rows_round_trip_through_packing(spark):
    texts = [None, "", "x" * 15, "y" * 16, "z" * 31, "long" * 10_000, *["crowd"] * 200]
    rows = [*enumerate(texts), (None, "no id"), (999, "twice"), (999, "twice")]
    pieces_df = packing.split_into_pieces(
        documents(spark, rows), SINGLE_BYTE_VOCABULARY, 300, capacity=16
    )
    name_collision_df = pieces_df.selectExpr(
        "*", "'extra' AS number", "'extra' AS offset"
    )
    packed_df = packing.pack_pieces(name_collision_df, capacity=16)
    packed_pieces = packed_df.collect()
    assert_gapless(packed_pieces, 16)
    assert {piece.number for piece in packed_pieces} == {"extra"}

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in packed_pieces:
        assert piece.piece == 0 or piece.length == 16
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")[
            piece.offset :
        ]
        actual.update(
            (piece.doc_id, piece.start + i, ids[i]) for i in range(piece.length)
        )
    assert actual == Counter(
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate([*(text or "").encode(), 300])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(documents(spark, []), SINGLE_BYTE_VOCABULARY, 0)
        ).count()
        == 0
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 2049 AS length"))


def test_query_matches_reference_tokenizer_and_minimizes_sequence_count(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TRAINING_TOKENIZER)))
    table = run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pydict()
    encodings = tokenizer.encode_batch(table["text"], add_special_tokens=False)
    expected = Counter()
    for doc_id, encoding in zip(table["doc_id"], encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        stops = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id, piece_index, start, stop - start, zlib.crc32(ids[start:stop])
            ] += 1

    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        count_row_values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert assert_gapless(packed_df.collect(), 2048) == min_sequences
