"""Exact top-k inner product search with block-max pruning.

See Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning" (2024).
Each dimension is a term with an integer weight. A block is a range of documents that stores each
term's maximum weight, plus its minimum for negative query weights. Together they give an upper
bound on a query's scores in the block. A query visits blocks in descending order of that bound,
scores them using the forward index, and stops when the bound falls below its k-th score.

Each vector is shuffled once, to its shard. A task indexes the shard once and streams all queries
through the index in batches. Each query carries a ``floor``: its k-th score on a bounded sample of
the vectors, which is a lower bound on the true k-th score. All shards therefore prune against the
same threshold from the first block, and return only candidates that could reach the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    isnotnull,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from barlytics.llm.documents import limit_arrow_batch_size
from barlytics.operators.partitioning import hash_bucket, explode_buckets, spread

SHARD_ROWS = 65_536
SEED_ROWS = 8_192
QUERIES_PER_BATCH = 1_024
BLOCK_ROWS = 16

_INT64_INFO = np.iinfo(np.int64)
_QUERY_BATCH_SCHEMA = (
    "queries array<struct<vec_id: long, weights: array<long>, floor: long>>"
)


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    batch_queries: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and integer ``weights``. Ranks start at 1, and ties go to the
    smaller id. If there are fewer than ``k`` candidates, all are returned. Rows with a null id,
    null weights or a null element are dropped. Shorter vectors are zero-padded. Duplicate vectors
    are separate candidates, while queries are deduplicated by id, keeping the minimum ``weights``.
    Scores are clamped to the int64 range. Extra columns are ignored, regardless of their names. If
    either input is empty, the result is empty. Shard and batch sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(vectors.count() / shard_rows))
    sample = (
        vectors.orderBy(xxhash64("vec_id")).limit(min(SEED_ROWS, shard_rows)).toArrow()
    )
    options = {"k": k, "exclude_own_id": exclude_own_id}

    queries = spread(queries, ["vec_id"], queries.count() / batch_queries)
    unique_queries = limit_arrow_batch_size(
        queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    )
    build_batches = partial(
        _batch_queries_with_thresholds,
        sample=Shard(sample),
        size=batch_queries,
        **options,
    )
    query_batches = unique_queries.mapInArrow(
        build_batches, _QUERY_BATCH_SCHEMA
    ).withColumn("shard", explode_buckets(lit(num_shards)))
    sharded_vectors = vectors.withColumn(
        "shard", hash_bucket("vec_id", lit(num_shards))
    )
    candidates = (
        spread(
            sharded_vectors.unionByName(query_batches, allowMissingColumns=True),
            ["shard"],
            num_shards,
        )
        .sortWithinPartitions("shard", isnotnull("queries"))
        .mapInArrow(
            partial(_search_shards, **options), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("weights").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("weights", lambda x: x.isNotNull())
    )


class BlockMaxIndex:
    """Block-max index over one shard. ``blocks_scored`` counts blocks scored across all searches."""

    def __init__(
        self, ids: np.ndarray, weights: np.ndarray, block_rows: int = BLOCK_ROWS
    ) -> None:
        order = _kd_tree_order(weights, np.arange(len(ids)), block_rows)
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = order[np.minimum(slots, len(ids) - 1)]
        self._used = slots < len(ids)
        self._ids = ids[row_indices]
        self._forward = weights[row_indices]
        self._greatest, self._least = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def hold_as(self, dtype: type) -> None:
        """Cast the stored weights to ``dtype`` to match the queries."""
        if self._forward.dtype != dtype:
            weight_arrays = self._forward, self._greatest, self._least
            converted = (
                weights.astype(np.int64).astype(dtype) for weights in weight_arrays
            )
            self._forward, self._greatest, self._least = converted

    def search(
        self,
        query: np.ndarray,
        k: int,
        skip_id: int | None = None,
        floor: int = _INT64_INFO.min,
    ):
        """Return the ids and scores of the top ``k`` vectors scoring at least ``floor``, best first."""
        upper_bounds = _to_int64(
            self._greatest @ query.clip(min=0) + self._least @ query.clip(max=0)
        )
        pending_blocks = np.argsort(upper_bounds)[::-1][
            : np.count_nonzero(upper_bounds >= floor)
        ]
        ids = scores = np.zeros(0, np.int64)
        blocks_per_step = 2
        while len(pending_blocks):
            blocks = pending_blocks[:blocks_per_step]
            pending_blocks = pending_blocks[blocks_per_step:]
            self.blocks_scored += len(blocks)
            new_ids = self._ids[blocks].ravel()
            new_scores = _to_int64(
                self._forward[blocks].reshape(len(new_ids), -1) @ query
            )
            threshold = scores[-1] if len(scores) == k else floor
            is_candidate = (
                self._used[blocks].ravel()
                & (new_ids != skip_id)
                & (new_scores >= threshold)
            )
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                # Keep blocks whose bound equals the k-th score: a smaller id would win the tie-break.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            blocks_per_step = min(4 * blocks_per_step, 256)
        return ids, scores


def _kd_tree_order(
    weights: np.ndarray, row_indices: np.ndarray, block_rows: int
) -> np.ndarray:
    """Order rows by recursively bisecting on the widest dimension, to tighten the block bounds."""
    if len(row_indices) <= block_rows:
        return row_indices
    node_weights = weights[row_indices]
    row_indices = row_indices[
        np.argsort(node_weights[:, np.argmax(np.ptp(node_weights, axis=0))])
    ]
    halves = np.split(
        row_indices, [math.ceil(len(row_indices) / block_rows / 2) * block_rows]
    )
    return np.concatenate(
        [_kd_tree_order(weights, half, block_rows) for half in halves]
    )


def _to_int64(scores: np.ndarray) -> np.ndarray:
    clamped = (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
    return clamped.astype(np.int64)


class Shard:
    """An indexed shard of vectors, searched using the fastest dtype that keeps scores exact."""

    def __init__(self, vectors: pa.Table) -> None:
        self._index = None
        if len(vectors):
            self._width = max(
                1, pc.max(pc.list_value_length(vectors["weights"])).as_py()
            )
            weights = _to_dense_matrix(vectors["weights"], self._width)
            self._reach = self._width * _max_abs_weight(weights)
            self._index = BlockMaxIndex(vectors["vec_id"].to_numpy(), weights)

    def answer(
        self, queries: pa.RecordBatch, k: int, exclude_own_id: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id with the ids and scores of its top matches at or above ``floor``."""
        if self._index is None:
            return
        weights = _to_dense_matrix(queries["weights"], self._width)
        score_bound = self._reach * _max_abs_weight(weights)
        dtype = (
            np.float32
            if score_bound <= 2**24
            else np.float64 if score_bound <= 2**53 else object
        )
        self._index.hold_as(dtype)
        ids = queries["vec_id"].to_pylist()
        floors = queries["floor"].to_pylist()
        for query_id, query, floor in zip(ids, weights.astype(dtype), floors):
            skip_id = query_id if exclude_own_id else None
            yield query_id, *self._index.search(query, k, skip_id, floor)


def _batch_queries_with_thresholds(
    batches: Iterator[pa.RecordBatch],
    sample: Shard,
    size: int,
    k: int,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute each query's ``floor`` on the sample and pack up to ``size`` queries per row."""
    for batch in batches:
        floors = np.full(len(batch), _INT64_INFO.min)
        sample_results = sample.answer(
            batch.append_column("floor", floors.copy()), k, exclude_own_id
        )
        for i, (_, _, scores) in enumerate(sample_results):
            floors[i] = scores[-1] if len(scores) == k else _INT64_INFO.min
        queries = batch.append_column("floor", floors).to_struct_array()
        offsets = [*range(0, len(batch), size), len(batch)]
        yield pa.record_batch({"queries": pa.ListArray.from_arrays(offsets, queries)})


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Index and search each shard. Rows must be sorted by shard, with vectors before queries."""
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches), key=itemgetter(0)
    ):
        vectors, shard = [], None
        for _, batch in shard_batches:
            vectors.append(batch.select(["vec_id", "weights"]).drop_null())
            for queries in batch["queries"].drop_null():
                shard = shard or Shard(pa.Table.from_batches(vectors))
                query_batch = pa.RecordBatch.from_struct_array(queries.values)
                results = [
                    np.stack([np.full(len(ids), query_id), ids, scores])
                    for query_id, ids, scores in shard.answer(
                        query_batch, k, exclude_own_id
                    )
                ]
                if results:
                    yield pa.record_batch(
                        list(np.hstack(results)), ["query_id", "vec_id", "score"]
                    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard_id, (start, stop) in zip(shard_ids, pairwise([*starts, len(batch)])):
            yield shard_id, batch[start:stop]


def _to_dense_matrix(weights: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate to ``width``. Truncation is safe because no indexed vector is longer."""
    weights = pc.list_slice(weights, 0, width)
    lengths = pc.list_value_length(weights).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(weights).to_numpy()
    return matrix


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(1, int(weights.max(initial=0)), -int(weights.min(initial=0)))
