"""Pack tokenized documents into fixed-capacity training sequences.

Spark computes a histogram of piece lengths, which has at most ``capacity`` entries.
:mod:`barlytics.llm.packing_plan` turns it into a single plan for the whole corpus. Spark then
numbers the pieces within each length and joins them to the plan to assign a sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from barlytics.llm import arrays, bpe
from barlytics.llm.packing_plan import (
    GROUPS,
    SMALL_SHARE,
    PackingPattern,
    plan_sequences,
)
from barlytics.llm.vocabulary import Vocabulary
from barlytics.session import materialize

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the binary-packed ``token_ids``. Only a
    document's first piece can be shorter than ``capacity``. A null or empty text yields one piece
    containing only ``end_id``. Rows are split independently, including duplicates and null ids.
    """

    def split_shard(shard: pa.RecordBatch) -> dict:
        data, byte_offsets = arrays.utf8_buffers(
            bpe.encode_texts(shard["text"], vocabulary)
        )
        bytes_per_id = bpe.ID_TYPE.itemsize
        token_ids = np.insert(
            data.view(bpe.ID_TYPE), byte_offsets[1:] // bytes_per_id, end_id
        )
        token_counts = np.diff(byte_offsets) // bytes_per_id + 1
        piece_counts = -(-token_counts // capacity)
        row_idx = np.repeat(np.arange(len(shard)), piece_counts)
        piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stop = (
            token_counts[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        return {
            "doc_id": shard["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "token_ids": arrays.binary_array(
                token_ids, arrays.lengths_to_offsets(stop - start) * bytes_per_id
            ),
        }

    return bpe.map_shards(
        bpe.select_valid_texts(documents), "text", split_shard, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Sequences are numbered from 0 and filled without gaps. Every row,
    including duplicates, gets its own position, independent of input order and partitioning. Empty
    input returns an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "doc_id", "piece", col("length").cast("long")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    plan = plan_sequences(counts, capacity, groups, small_share)
    placements = np.array(list(_iter_placements(plan)), np.int64)
    placements = spark.createDataFrame(
        pa.table(
            list(placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
        )
    )
    assigned = _number_within_lengths(pieces).join(broadcast(placements), "length")
    assigned = assigned.filter("number >= first_number AND number < end_number")
    return assigned.select(
        "row.*",
        expr("first_sequence + (number - first_number) DIV each").alias("sequence_id"),
        expr("first_offset + (number - first_number) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers and its starting position for each pattern and length."""
    next_number, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_number = next_number[length]
            next_number[length] += per_sequence * pattern.sequences
            yield length, first_number, next_number[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.sequences


def _number_within_lengths(pieces: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based row number within each length.

    Lengths can be heavily skewed, so the n pieces of a length are hashed into about sqrt(n) buckets.
    """
    bucket_counts = pieces.groupBy("length").agg(ceil(sqrt(count("*"))).alias("slices"))
    bucketed = pieces.join(broadcast(bucket_counts), "length").withColumn(
        "slice", pmod(xxhash64("doc_id", "piece"), col("slices"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    bucket_offsets = (
        bucketed.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    with_offsets = bucketed.join(bucket_offsets, ["length", "slice"])
    return with_offsets.withColumn("number", col("before") + row_number - 1)
