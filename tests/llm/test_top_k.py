"""Tests comparing block-max search with brute-force search."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from barlytics.llm import queries, queries_sql
from barlytics.llm.top_k import BLOCK_ROWS, BlockMaxIndex, quantise, top_k
from barlytics.operators.partitioning import spread
from tests.comparison import assert_same_rows
from tests.llm.corpus import count_row_values, run_sql


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "weights": pa.list_(pa.int64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr("*", "'x' AS score", "'x' AS shard")


def expected(query_rows, candidate_rows, k: int) -> Counter:
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    def score(query, vector) -> int:
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector))))

    result = Counter()
    for query_id, query in dict(sorted(filter_valid(query_rows), reverse=True)).items():
        ranked = sorted(
            (-score(query, v), i)
            for i, v in filter_valid(candidate_rows)
            if i != query_id
        )
        result.update(
            (query_id, rank + 1, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k])
        )
    return result


def test_handles_ties_and_edge_cases_across_shards_and_batches(spark):
    weights = np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist()
    rows = [
        *enumerate(weights + [[2, 2, 2, 2]] * 100),
        *[
            (500, None),
            (501, [1, None]),
            (502, []),
            (503, [1, 1, 1, 1, 9]),
            (None, [5, 5, 5, 5]),
        ],
        *[
            (504, [3, -3, 3, 3]),
            (504, [3, -3, 3, 3]),
            (505, [2**62, 1]),
            (506, [2**31 + 1, 1]),
        ],
    ]
    query_rows = rows[::13] + rows[-9:]
    result_df = top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        5,
        shard_rows=90,
        batch_queries=16,
    )
    assert count_row_values(result_df, "*") == expected(query_rows, rows, 5)


def test_handles_few_or_no_candidates(spark):
    pair_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(top_k(pair_df, pair_df).collect()) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_k(pair_df, empty_df).count() == top_k(empty_df, pair_df).count() == 0


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1_000, 1_000, (64, 16))
    weights = (centres.repeat(64, axis=0) + rng.integers(-20, 20, (4_096, 16))).astype(
        float
    )
    index = BlockMaxIndex(np.arange(4_096), weights)
    for query in weights[::128]:
        expected_ids = np.argsort(-(weights @ query), kind="stable")[:10]
        assert index.search(query, 10)[0].tolist() == expected_ids.tolist()
    assert index.blocks_scored < 0.2 * 32 * 4_096 / BLOCK_ROWS


def test_prunes_shard_below_external_score_threshold():
    weights = np.random.default_rng(2).integers(-9, 10, (1_000, 4))
    index = BlockMaxIndex(np.arange(1_000), weights)
    query = np.array([1, 1, 1, 1])
    assert len(index.search(query, 10, floor=37)[0]) == index.blocks_scored == 0
    sorted_scores = np.sort(weights.sum(axis=1))[::-1]
    assert (
        index.search(query, 10, floor=sorted_scores[2])[1].tolist()
        == sorted_scores[sorted_scores >= sorted_scores[2]][:10].tolist()
    )


def test_shuffles_each_vector_once_regardless_of_query_batch_count(spark, monkeypatch):
    shuffle_inputs = []

    def spy_spread(df, keys, tasks):
        shuffle_inputs.append(df)
        return spread(df, keys, tasks)

    monkeypatch.setattr("barlytics.llm.top_k.spread", spy_spread)
    rows = list(enumerate(np.random.default_rng(3).integers(-9, 10, (200, 3)).tolist()))
    result_df = top_k(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        3,
        shard_rows=20,
        batch_queries=8,
    )
    assert count_row_values(result_df, "*") == expected(rows, rows, 3)
    assert shuffle_inputs[-1].filter("queries IS NULL").count() == len(rows)


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None]
    df = spark.createDataFrame(
        pa.table({"x": pa.array(vectors, pa.list_(pa.float32()))})
    )
    actual = [row[0] for row in df.select(quantise(col("x"), 1024)).collect()]
    assert actual == [[512, -1], None, None, None, None]


def test_query_matches_reference_sql(spark, sample_dir):
    expected_rows = run_sql(queries_sql.BEST_INNER_PRODUCTS, sample_dir)
    assert_same_rows(queries.best_inner_products(spark, sample_dir), expected_rows)
