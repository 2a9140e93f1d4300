"""Build a trie of shared conversation prefixes and compute the savings from deduplicating them.

Each distinct prefix of turns is a node. Its id is a 128-bit hash of that prefix: the cumulative XOR
of the turn hashes, each of which includes the turn's depth. A single aggregation therefore yields
the nodes at every depth. Conversations are numbered and hashed in blocks, so they need not fit in
one task. Subtree sums are computed by :mod:`barlytics.llm.centroids`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from barlytics.functions.numeric import floor_div
from barlytics.functions.series import SeriesSpec
from barlytics.llm.centroids import MAX_TASK_NODES, subtree_sums
from barlytics.llm.documents import text_or_empty
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.operators.ordering import with_row_numbers
from barlytics.session import materialize

BLOCK_TURNS = 10_000
BLOCK_IDS = 4_096
ROOT = bytes(16)

_WEIGHT_COLUMNS = ("n_leaves", "saved_tokens")
_HASH_COLUMNS = ("low", "high")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames. A node's *members* are the conversations with its prefix.

    Attributes:
        nodes: One row per ``node``, with its ``parent`` and ``depth``. ``conv_id`` is its smallest
            member id and ``parent_conv_id`` is its parent's. ``n_convs`` counts its members,
            ``n_children`` its children and ``n_leaves`` the leaves in its subtree. ``saved_tokens``
            is the number of words saved in the subtree by storing each node's last turn once rather
            than once per member. A subtree includes the node itself. The root has depth 0 and no
            parent.
        endings: One row per ``conv_id``, with its terminal ``node``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    task_nodes: int = MAX_TASK_NODES,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are sorted by ``turn``, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty. Duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. Words are split on ASCII whitespace, and long texts are not truncated.
    The ``conv_id`` column of ``conv_ids`` may list additional conversations, which have no turns
    and end at the root. Other columns are ignored, regardless of name. With no conversations the
    trie is empty and has no root. ``task_nodes`` limits the number of nodes per task and does not
    affect the result.
    """
    steps = materialize(_steps(turns))
    endings = materialize(_find_terminal_nodes(steps, conv_ids))
    nodes = materialize(_build_nodes(steps, endings))
    sums = materialize(
        subtree_sums(_build_weighted_forest(steps, nodes), _WEIGHT_COLUMNS, task_nodes)
    )

    root_children = nodes.filter(col("depth") == 1).join(sums, "node")
    root_sums = root_children.groupBy(col("parent").alias("node")).sum(*_WEIGHT_COLUMNS)
    parents = nodes.filter(col("n_children") > 0).select(
        "node", "conv_id", "n_children"
    )
    parents = parents.toDF("parent", "parent_conv_id", "count")
    enriched_nodes = (
        broadcast_or_salted_join(nodes, parents, ["parent"], "node", "left")
        .select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
        )
        .join(sums.union(root_sums), "node", "left")
    )
    leaf_root_defaults = {"n_leaves": 1, "saved_tokens": 0}
    return PrefixTrie(enriched_nodes.fillna(leaf_root_defaults), endings)


def hash_terminal_ids(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node`` from its sorted, comma-joined conversation ids.

    Conversations can be heavily skewed towards one node. Its ids are therefore serialised in
    parallel, in ranges of ``BLOCK_IDS``, and only the hashing runs sequentially over the ranges.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    block = floor_div("conv_id", BLOCK_IDS).alias("block")
    id_blocks = endings.groupBy("node", block).agg(joined_ids.alias("ids"))
    sorted_blocks = id_blocks.repartition("node").sortWithinPartitions("node", "block")
    return sorted_blocks.mapInArrow(
        _hash_node_groups, "node binary, ends_sha256 string"
    )


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Return non-null ``conv_id``, ``role`` and ``text``, with each turn's position.

    ``place`` is the turn's row number within its conversation and ``places`` is the turn count.
    """
    content_cols = text_or_empty("role"), text_or_empty("text")
    # A unique row id lets even duplicate turns be distributed across tasks.
    row_id = monotonically_increasing_id().alias("copy")
    valid_turns = turns.select(
        col("conv_id").cast("long"), "turn", *content_cols, row_id
    ).dropna(subset="conv_id")
    return with_row_numbers(
        valid_turns, ["turn", "role", "text", "copy"], ["conv_id"]
    ).drop("turn", "copy")


def _steps(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``depth``, ``last`` depth, ``words``, ``node`` and ``parent``."""
    hashed = ordered_turns(turns).select(
        "conv_id",
        col("place").alias("depth"),
        col("places").alias("last"),
        floor_div("place", BLOCK_TURNS).alias("block"),
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        *(
            xxhash64(lit(hash_col), "place", "role", "text").alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
    )
    blocks = hashed.filter(col("last") >= BLOCK_TURNS).groupBy("conv_id", "block")
    blocks = blocks.agg(
        count("*").alias("count"), *(bit_xor(h).alias(h) for h in _HASH_COLUMNS)
    )
    preceding_blocks = SeriesSpec(("conv_id",), "block").before
    preceding_hash = struct(
        *(
            bit_xor(hash_col).over(preceding_blocks).alias(hash_col)
            for hash_col in _HASH_COLUMNS
        )
    )
    blocks = blocks.select("conv_id", "block", "count", preceding_hash.alias("carried"))

    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    prefix_hashes = [
        bit_xor(hash_col)
        .over(block_window)
        .bitwiseXOR(coalesce(f"carried.{hash_col}", lit(0)))
        for hash_col in _HASH_COLUMNS
    ]
    parent_hashes = [
        prefix_hash.bitwiseXOR(col(hash_col))
        for prefix_hash, hash_col in zip(prefix_hashes, _HASH_COLUMNS)
    ]
    return broadcast_or_salted_join(
        hashed, blocks, ["conv_id", "block"], "depth", "left"
    ).select(
        "conv_id",
        "depth",
        "last",
        "words",
        _node_id(prefix_hashes, "node"),
        _node_id(parent_hashes, "parent"),
    )


def _node_id(hash_parts: list[Column], column: str) -> Column:
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in hash_parts))).alias(
        column
    )


def _find_terminal_nodes(steps: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    endings = steps.filter(col("depth") == col("last")).select("conv_id", "node")
    if conv_ids is None:
        return endings
    default_endings = conv_ids.select(
        col("conv_id").cast("long"), lit(ROOT).alias("node")
    ).dropna()
    return (
        endings.union(default_endings)
        .groupBy("conv_id")
        .agg(F.max("node").alias("node"))
    )


def _build_nodes(steps: DataFrame, endings: DataFrame) -> DataFrame:
    root_rows = endings.select(
        "conv_id", lit(ROOT).alias("node"), lit(0).alias("depth")
    )
    nodes = (
        steps.unionByName(root_rows, allowMissingColumns=True)
        .groupBy("node", "parent", "depth", "words")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    )
    nodes = materialize(nodes)
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return nodes.join(child_counts, "node", "left").fillna({"n_children": 0})


def _build_weighted_forest(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the forest below the root for :func:`subtree_sums`. A node's smallest member owns it."""
    weights = nodes.select(
        "node",
        col("conv_id").alias("owner"),
        col("n_convs").alias("count"),
        (col("n_children") == 0).cast("long").alias("n_leaves"),
        ((col("n_convs") - 1) * col("words")).alias("saved_tokens"),
    )
    paths = steps.withColumnRenamed("conv_id", "path").drop("words")
    weighted_paths = materialize(
        broadcast_or_salted_join(paths, weights, ["node"], "path").drop("count")
    )
    depth = col("depth")
    owned_depth = when(col("owner") == col("path"), depth).otherwise(col("last") + 1)
    path_stats = weighted_paths.groupBy("path").agg(
        F.min(owned_depth).alias("owned_from"),
        min_by("node", depth).alias("component"),
        count("*").alias("count"),
    )
    return broadcast_or_salted_join(weighted_paths, path_stats, ["path"], "depth").drop(
        "owner", "count"
    )


def _hash_node_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's ids incrementally. A node's rows are contiguous but may span batches."""

    def to_record_batch(digests: dict) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array(list(digests), pa.binary()), "ends_sha256": hex_digests}
        )

    digests = {}
    for batch in filter(len, batches):
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            separator = b"," if node in digests else b""
            digests.setdefault(node, hashlib.sha256()).update(separator + ids.encode())
        pending = digests.popitem()
        yield to_record_batch(digests)
        digests = dict([pending])
    yield to_record_batch(digests)
