"""Subtree sums over a forest by centroid decomposition, in O(log n) rounds regardless of depth.

A component's *centroid* is the deepest node whose subtree contains more than half of the
component's nodes. That subtree's total is added as a partial sum to every node on the path from the
centroid to the component's root, inclusive. Removing the centroid splits the component into parts
of at most half its size, which are processed recursively. A node's weight is added to each of its
ancestors exactly once, in the first round that removes a node on the path between them. A node's
partial sums therefore add up to its subtree sum.

Spark splits all large components in parallel, one round per halving. Components small enough for a
single task are partitioned across tasks, which run the remaining rounds locally.

The forest is given as *steps*: the rows of paths that follow parent edges down from the roots and
together cover all nodes. Each node is *owned* by exactly one of the paths through it, and the steps
that a path owns form a suffix of that path.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.session import materialize, new_work_folder, write_pass

MAX_TASK_NODES = 1_024

_OUTPUT_BATCH_SIZE = 8_192


def subtree_sums(
    steps: DataFrame, weights: Sequence[str], task_nodes: int = MAX_TASK_NODES
) -> DataFrame:
    """Sum each of the long-typed ``weights`` columns over the subtree of every ``node``.

    Each step has a ``path``, a ``depth``, binary ``node`` and ``parent`` ids, and its tree's root
    node as ``component``. It also has the weight columns, which count only on the owning path's
    step, the depth from which its path owns nodes (``owned_from``), and the depth at which its path
    ends (``last``).
    """
    work_dir = new_work_folder(steps.sparkSession, "centroids")
    steps = steps.withColumn("step", xxhash64("path", "depth"))
    partial_sums, small_step_dfs = [], []
    for level in itertools.count():
        steps = write_pass(steps, f"{work_dir}/{level}")
        sizes = steps.groupBy("component").agg(
            count_if(_is_owned()).alias("nodes"), count("*").alias("count")
        )
        large = materialize(sizes.filter(col("nodes") > task_nodes))
        if large.isEmpty():
            break
        centroids = _centroids(steps, large)
        joined = broadcast_or_salted_join(
            steps, centroids, ["component"], "step", "left"
        ).drop("count")
        small_step_dfs.append(joined.filter(isnull("centroid")).drop("centroid"))
        large_steps = materialize(_with_branches(joined.filter(isnotnull("centroid"))))
        partial_sums.append(_propagate_centroid_totals(large_steps, weights))
        steps = _remove_centroids(large_steps).select(steps.columns)

    small_nodes = reduce(DataFrame.unionByName, small_step_dfs, steps).filter(
        _is_owned()
    )
    partial_sums.append(_sum_small_components(small_nodes, weights))
    sums = reduce(DataFrame.unionByName, partial_sums).groupBy("node").sum(*weights)
    return sums.toDF("node", *weights)


def _is_owned() -> Column:
    return col("depth") >= col("owned_from")


def _centroids(steps: DataFrame, large: DataFrame) -> DataFrame:
    """Find the ``centroid`` of each large component: its ``depth``, ``node`` and one ``path``."""
    owned_suffix_len = greatest(
        col("last") - greatest("depth", "owned_from") + 1, lit(0)
    )
    subtree_sizes = (
        broadcast_or_salted_join(steps, large, ["component"], "step")
        .groupBy("component", "count", "nodes", "depth", "node")
        .agg(F.sum(owned_suffix_len).alias("below"), F.min("path").alias("path"))
    )
    candidates = subtree_sizes.filter(2 * col("below") > col("nodes"))
    deepest = F.max(struct("depth", "node", "path"))
    return candidates.groupBy("component", "count").agg(deepest.alias("centroid"))


def _with_branches(steps: DataFrame) -> DataFrame:
    """Add ``crosses`` (the path contains the centroid) and ``branch`` (the child it visits next)."""
    centroid = col("centroid.node")
    paths = steps.groupBy("component", "path").agg(
        bool_or(col("node") == centroid).alias("crosses"),
        F.max(when(col("parent") == centroid, col("node"))).alias("branch"),
        count("*").alias("count"),
    )
    joined = broadcast_or_salted_join(
        steps, paths.filter("crosses"), ["component", "path"], "depth", "left"
    )
    return joined.fillna({"crosses": False}).drop("count")


def _propagate_centroid_totals(steps: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Emit each centroid's subtree total for every ``node`` from it up to the component root."""
    depth = col("depth")
    in_subtree = col("crosses") & (depth >= col("centroid.depth")) & _is_owned()
    on_root_path = (col("path") == col("centroid.path")) & (
        depth <= col("centroid.depth")
    )
    totals = steps.groupBy("component").agg(
        *(F.sum(when(in_subtree, col(name))).alias(name) for name in weights),
        count_if(on_root_path).alias("count"),
    )
    path_nodes = steps.filter(on_root_path).select("component", "node")
    return broadcast_or_salted_join(path_nodes, totals, ["component"], "node").select(
        "node", *weights
    )


def _remove_centroids(steps: DataFrame) -> DataFrame:
    """Drop each centroid, make its children component roots, and truncate the paths above it."""
    crosses = col("crosses")
    centroid_depth = col("centroid.depth")
    is_below = crosses & (col("depth") > centroid_depth)
    is_above = crosses & (col("depth") < centroid_depth)
    return steps.filter(col("node") != col("centroid.node")).withColumns(
        {
            "component": when(is_below, col("branch")).otherwise(col("component")),
            "last": when(is_above, centroid_depth - 1).otherwise(col("last")),
        }
    )


def _sum_small_components(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    weights_array = array(*weights).alias("weights")
    packed = nodes.select("component", "depth", "node", "parent", weights_array)
    sorted_nodes = packed.repartition("component").sortWithinPartitions(
        "component", "depth"
    )
    schema = ", ".join(["node binary", *(f"{name} long" for name in weights)])
    return sorted_nodes.mapInArrow(
        partial(_sum_component_batches, weights=weights), schema
    )


def _sum_component_batches(
    batches: Iterator[pa.RecordBatch], weights: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_node_sums() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in itertools.groupby(rows, itemgetter("component")):
            nodes, parents, node_weights = zip(
                *map(itemgetter("node", "parent", "weights"), members)
            )
            node_index = {node: i for i, node in enumerate(nodes)}
            sums = local_subtree_sums(
                [node_index.get(parent, -1) for parent in parents],
                np.array(node_weights),
            )
            yield from zip(nodes, *sums.T.tolist())

    node_sums = iter_node_sums()
    while output_rows := list(itertools.islice(node_sums, _OUTPUT_BATCH_SIZE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*output_rows))), ["node", *weights]
        )


def local_subtree_sums(parents: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Compute the subtree sums of one tree in memory. Every node must come after its parent."""
    sums = np.zeros_like(weights)
    components = [list(range(len(parents)))]
    while components:
        root, *descendants = members = components.pop()
        sizes = dict.fromkeys(members, 1)
        for node in reversed(descendants):
            sizes[parents[node]] += sizes[node]
        centroid = next(
            node for node in reversed(members) if 2 * sizes[node] > len(members)
        )

        root_of, parts = {}, defaultdict(list)
        for node in members:
            is_part_root = node in (root, centroid) or parents[node] == centroid
            root_of[node] = node if is_part_root else root_of[parents[node]]
            parts[root_of[node]].append(node)
        centroid_subtree = [
            node for node in members if centroid == root or root_of[node] != root
        ]
        path = [centroid]
        while path[-1] != root:
            path.append(parents[path[-1]])
        sums[path] += weights[centroid_subtree].sum(axis=0)
        components += [
            part for part_root, part in parts.items() if part_root != centroid
        ]
    return sums
