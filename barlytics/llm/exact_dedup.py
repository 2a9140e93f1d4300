"""Exact deduplication by comparing full byte strings in Patricia tries.

Texts are partitioned by length and content hash, and each task inserts its texts into a
compressed radix trie whose terminal nodes track the surviving row for their text. The hash is
used only for partitioning: two texts are equal when they end at the same node.

A trie key is the length, the hash and then the text, so rows sorted by length and hash fill one
subtree at a time. When the trie exceeds its memory budget, completed subtrees are flushed and
released, while unread rows stay in Spark's sorter, which spills them to disk.

To handle skew, a heavily duplicated text is salted across about ``sqrt(copies)`` tries, whose
survivors are then merged in a second pass.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from barlytics.llm.documents import (
    limit_arrow_batch_size,
    filter_documents,
    keyed_texts,
)
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.operators.partitioning import hash_bucket
from barlytics.session import materialize

SALT_THRESHOLD = 500
TRIE_BYTES = 16 << 20

_BYTES_PER_ROW = 400
_PARTITION_KEYS = ("length", "text_hash")
_PASSTHROUGH_COLUMNS = ("doc_id", *_PARTITION_KEYS, "salt", "text_sha256")
_RESULT_SCHEMA = (
    "doc_id long, length int, text_hash long, salt long, text_sha256 string,"
    " keep_id long, group_size long, kept boolean, content binary"
)


def find_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    unsplit_copies: int = SALT_THRESHOLD,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with byte-identical text, the one with the ``"smallest"`` or ``"largest"`` id is
    kept. Null text is treated as empty, and null ids sort last. Duplicate rows are each returned
    and counted, and exactly one row per text is kept. A text longer than ``trie_bytes`` gets its
    own trie. Empty input gives an empty result.
    """
    assignments = _assign_survivors(documents, keep, unsplit_copies, trie_bytes)
    return assignments.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    assignments = _assign_survivors(documents, keep, SALT_THRESHOLD, TRIE_BYTES)
    key = F.struct("doc_id", "text_hash").alias("key")
    return filter_documents(documents, assignments.select(key, "kept"))


def _assign_survivors(
    documents: DataFrame, keep: str, unsplit_copies: int, trie_bytes: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    dedup_fn = partial(
        _deduplicate_partition,
        sign=1 if keep == "smallest" else -1,
        trie_bytes=trie_bytes,
    )

    def run_dedup_pass(rows: DataFrame) -> DataFrame:
        key_cols = [*_PARTITION_KEYS, "part"]
        return (
            rows.repartition(*key_cols)
            .sortWithinPartitions(*key_cols)
            .mapInArrow(dedup_fn, _RESULT_SCHEMA)
        )

    texts = limit_arrow_batch_size(keyed_texts(documents)).select(
        "key.*",
        octet_length("text").alias("length"),
        sha2("text", 256).alias("text_sha256"),
        col("text").cast("binary").alias("content"),
        lit(1).cast("long").alias("group_size"),
        # Include the input partition id so copies with the same or a null id still spread over salts.
        xxhash64("key.doc_id", spark_partition_id()).alias("lot"),
    )
    hot_keys = (
        texts.groupBy(*_PARTITION_KEYS).count().filter(col("count") > unsplit_copies)
    )
    salt = hash_bucket("lot", ceil(sqrt("count")))
    salted = broadcast_or_salted_join(
        texts, hot_keys, _PARTITION_KEYS, "lot", "left"
    ).withColumns({"salt": salt, "part": coalesce(salt, lit(0))})
    first_pass = materialize(run_dedup_pass(salted))

    salted_survivors = first_pass.filter(col("content").isNotNull()).withColumn(
        "part", lit(0)
    )
    result_cols = ("keep_id", "group_size", "kept")
    second_pass = run_dedup_pass(salted_survivors).select(
        "text_sha256", "salt", F.struct(*result_cols).alias("whole")
    )
    merged = first_pass.join(second_pass, ["text_sha256", "salt"]).withColumns(
        {
            "keep_id": col("whole.keep_id"),
            "group_size": col("whole.group_size"),
            "kept": col("kept") & col("whole.kept"),
        }
    )
    return first_pass.filter(col("salt").isNull()).unionByName(merged.drop("whole"))


@dataclass
class TrieNode:
    """A Patricia trie node whose incoming edge is labelled ``label``.

    On a terminal node, ``rows`` counts the key's occurrences and ``owner`` is the smallest
    candidate tuple inserted with it.
    """

    label: bytes = b""
    children: dict[int, TrieNode] = field(default_factory=dict)
    rows: int = 0
    owner: tuple | None = None

    def insert(self, key: bytes, candidate: tuple, rows: int = 1) -> TrieNode:
        """Add ``rows`` occurrences of ``key`` below this node and return the terminal node."""
        node, offset = self, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = TrieNode(key[offset:])
            elif not key.startswith(child.label, offset):
                child = child._fork(_common_prefix_length(child.label, key[offset:]))
            node.children[key[offset]] = child
            node, offset = child, offset + len(child.label)
        node.rows += rows
        node.owner = candidate if node.owner is None else min(node.owner, candidate)
        return node

    def _fork(self, prefix_length: int) -> TrieNode:
        """Split this node's edge after ``prefix_length`` bytes and return the new parent node."""
        parent = TrieNode(self.label[:prefix_length], {self.label[prefix_length]: self})
        self.label = self.label[prefix_length:]
        return parent


def _common_prefix_length(first: bytes, second: bytes) -> int:
    min_length = min(len(first), len(second))
    mismatches = np.frombuffer(first, np.uint8, min_length) != np.frombuffer(
        second, np.uint8, min_length
    )
    index = int(mismatches.argmax())
    return index if mismatches[index] else min_length


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], sign: int, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = TrieNode()
    buffer = []
    buffer_bytes = 0
    last_prefix = None
    for row in _rows(batches):
        prefix = struct.pack(">iqq", row["length"], row["text_hash"], row["part"])
        if prefix != last_prefix and buffer_bytes > trie_bytes:
            yield _build_result_batch(buffer, sign)
            trie, buffer, buffer_bytes = TrieNode(), [], 0
        last_prefix = prefix
        content = row.pop("content")
        candidate = (
            row["doc_id"] is None,
            sign * (row["doc_id"] or 0),
            len(buffer),
            content,
        )
        terminal = trie.insert(prefix + content, candidate, row["group_size"])
        is_new = terminal.rows == row["group_size"]
        buffer.append((row, terminal))
        buffer_bytes += _BYTES_PER_ROW + is_new * len(content)
    if buffer:
        yield _build_result_batch(buffer, sign)


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _build_result_batch(
    buffer: list[tuple[dict, TrieNode]], sign: int
) -> pa.RecordBatch:
    """Annotate the buffered rows with their survivors. Only salted survivors retain their text."""
    records = []
    for index, (row, terminal) in enumerate(buffer):
        is_null_id, signed_id, survivor_index, content = terminal.owner
        kept = index == survivor_index
        payload = content if kept and row["salt"] is not None else None
        keep_id = None if is_null_id else sign * signed_id
        records.append(
            (
                *(row[name] for name in _PASSTHROUGH_COLUMNS),
                keep_id,
                terminal.rows,
                kept,
                payload,
            )
        )
    int64 = pa.int64()
    types = (
        int64,
        pa.int32(),
        int64,
        int64,
        pa.string(),
        int64,
        int64,
        pa.bool_(),
        pa.binary(),
    )
    names = [*_PASSTHROUGH_COLUMNS, "keep_id", "group_size", "kept", "content"]
    return pa.record_batch(list(map(pa.array, zip(*records), types)), names=names)
