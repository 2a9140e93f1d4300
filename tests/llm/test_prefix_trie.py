"""Tests comparing the prefix trie with a dictionary-based reference on synthetic conversations."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barlytics.llm import centroids, prefix_trie, queries
from barlytics.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import CONFLICTING_COLUMNS, count_row_values, generate_text

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "depth", "place", "parent")
    )
    return spark.createDataFrame(table).select("*", *extra_columns)


def group_turns_by_conversation(rows) -> dict[int, list[tuple[str, str]]]:
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (-math.inf if turn is None else turn, role or "", text or "")
            )
    return {
        conv_id: [entry[1:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def expected(conversations: dict[int, list]) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    tokens_saved = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            tokens_saved[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode().split()) if node else 0
            )

    def make_manifest_row(node: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            tokens_saved[node],
        )
        return (
            conv_ids[0],
            len(node),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(
        make_manifest_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items()
    )


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    messages = [("user", "hi there")] * 4 + [
        ("use", "rhi there"),
        (None, "a\tb\x0bc d"),
        ("", None),
    ]
    return [
        *(
            (n, turn, *rng.choice(messages))
            for n in range(-20, 100)
            for turn in range(n % 5)
        ),
        *(
            (n, turn, "user", f"step {turn}")
            for n in (200, 201)
            for turn in range(n - 160)
        ),
        *[(300, None, "user", "z"), (300, 0, "user", "b"), (300, 0, "user", "a")],
        (301, 7, "user", "z"),
        *[(302, 1, "user", "again")] * 9,
        *((n, 0, "user", generate_text(50_000, 1)) for n in (2**40, 2**40 + 1)),
        (None, 0, "user", "hi there"),
    ]


def test_handles_edge_cases_and_long_conversations_with_small_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 8)
    max_sizes = []
    original_centroids = centroids._centroids

    def spy_centroids(steps, large_components):
        max_sizes.append(large_components.select(F.max("nodes")).first()[0])
        return original_centroids(steps, large_components)

    monkeypatch.setattr(centroids, "_centroids", spy_centroids)
    rows = make_edge_case_turns()
    id_only_rows = [(n, None, None, None) for n in (0, 5, 5, 1, None)]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), make_turns_df(spark, id_only_rows), task_nodes=6
    )
    assert count_row_values(queries.trie_manifest(trie), "*") == expected(
        {0: [], 5: []} | group_turns_by_conversation(rows)
    )
    assert len(max_sizes) >= 3
    assert all(
        2 * current <= previous for previous, current in zip(max_sizes, max_sizes[1:])
    )


def test_trie_matches_reference_on_sample_data(spark, sample_dir):
    turns_df = queries.read_table(spark, sample_dir, "conversations")
    manifest_df = queries.trie_manifest(build_prefix_trie(turns_df))
    assert count_row_values(manifest_df, "*") == expected(
        group_turns_by_conversation(turns_df.select(TURNS_SCHEMA.names).collect())
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = make_turns_df(spark, [])
    assert queries.trie_manifest(build_prefix_trie(empty_df)).collect() == []
    root_only_trie = build_prefix_trie(empty_df, spark.range(3).toDF("conv_id"))
    assert count_row_values(queries.trie_manifest(root_only_trie), "*") == expected(
        {0: [], 1: [], 2: []}
    )


def test_node_digest_spans_batch_boundaries():
    batches = [
        {"node": [b"a", b"b"], "ids": ["1", "2,3"]},
        {"node": [b"b"], "ids": ["4"]},
    ]
    actual = pa.Table.from_batches(
        prefix_trie._hash_node_groups(map(pa.record_batch, batches))
    )
    digests = [hashlib.sha256(ids).hexdigest() for ids in (b"1", b"2,3,4")]
    assert actual.to_pydict() == {"node": [b"a", b"b"], "ends_sha256": digests}


@given(st.lists(st.integers(0, 5), max_size=60))
def test_centroid_subtree_sums_match_bottom_up_aggregation(parent_offsets):
    parents = [-1, *(max(0, i - offset) for i, offset in enumerate(parent_offsets))]
    weights = np.arange(2 * len(parents)).reshape(-1, 2) ** 2
    sums = weights.copy()
    for node in range(len(parents) - 1, 0, -1):
        sums[parents[node]] += sums[node]
    assert centroids.local_subtree_sums(parents, weights).tolist() == sums.tolist()
