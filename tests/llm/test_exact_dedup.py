"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from barlytics.llm import exact_dedup, queries, queries_sql
from barlytics.llm.exact_dedup import (
    TrieNode,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from barlytics.session import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import Rows, count_row_values, documents, run_sql

LONG_TEXT = "é" * 1_000_000
ROWS: Rows = [
    *enumerate(
        [
            "a",
            "ab",
            "abc",
            "A",
            "a ",
            "a",
            None,
            "",
            LONG_TEXT,
            LONG_TEXT + "x",
            LONG_TEXT,
            "é",
        ]
    ),
    *((doc_id, "crowd") for doc_id in range(100, 160)),
    *[(20, "twice"), (20, "twice"), (20, "same id"), (-(2**63), "ab"), (159, "crowd")],
    *[(None, "a"), (None, "nameless"), (None, "nameless"), (None, "crowd")],
]


def expected(rows: Rows, choose) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    result = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            result[
                doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest
            ] += 1
    return result


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
@settings(deadline=None)
def test_trie_counts_keys_and_has_no_redundant_nodes(keys):
    trie = TrieNode()
    terminal_nodes = [trie.insert(key, (i,)) for i, key in enumerate(keys)]
    assert [(terminal.rows, terminal.owner) for terminal in terminal_nodes] == [
        (keys.count(key), (keys.index(key),)) for key in keys
    ]
    nodes = list(trie.children.values())
    for node in nodes:
        assert node.rows or len(node.children) > 1
        nodes += node.children.values()


@pytest.mark.parametrize(
    ("keep", "choose", "limits"),
    [("smallest", min, {}), ("largest", max, {"unsplit_copies": 1, "trie_bytes": 1})],
)
def test_assigns_canonical_id_to_every_row(spark, keep, choose, limits):
    result_df = find_exact_duplicates(documents(spark, ROWS), keep, **limits)
    assert count_row_values(result_df, "*") == expected(ROWS, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 2)
    rows = list(enumerate(["aa", "ab", "ba", "bb", "cc"] * 4))
    result_df = find_exact_duplicates(documents(spark, rows), unsplit_copies=2)
    assert count_row_values(result_df, "*") == expected(rows, min)


def test_duplicates_with_same_id_are_salted_across_tries(
    spark, as_if_large, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    docs_df = spark.range(0, 400, 1, 8).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    result_df = find_exact_duplicates(docs_df, unsplit_copies=10)
    assert count_row_values(result_df, "*") == expected([(7, "same")] * 400, min)
    assert max(count_row_values(materialized_dfs[0], "salt").values()) <= 200


def test_drop_duplicates_keeps_one_full_row_per_text(spark, as_if_large):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_row_values(deduped_df, "doc_id") == Counter(
        (row[0],) for row in expected(ROWS, min) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected_rows = run_sql(queries_sql.EXACT_DUPLICATES, sample_dir)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected_rows)
