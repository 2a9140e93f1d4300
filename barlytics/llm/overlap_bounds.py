"""Prune candidate pairs across tiles of similar texts with exact length and positional filters.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Sort a text's
shingles by ascending frequency. If a shingle is the first it shares with another text, their
overlap is at most the suffix starting at that shingle. This gives an upper bound on the other
text's size, stored as ``room``. Two texts can match only if each is within the other's bound at
some shingle. The smaller text is then also within its own bound there, flagged as ``roomy``.

A page's unique content sorts before its template, so ``roomy`` is false for the template's shingles
and pages that share only a template are never paired. Shingle counts are pre-aggregated per tile
before the shuffle, and postings are merged for connected texts within a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from barlytics.llm import arrays
from barlytics.llm.joins import broadcast_or_salted_join, salted_join
from barlytics.llm.minhash import ShingleSets, SimilaritySettings
from barlytics.session import materialize

_HOME_FIELD = "home struct<hub: long, part: long>"
_SHINGLE_COUNTS_SCHEMA = (
    f"{_HOME_FIELD}, shingle long, holders long, low_root long, high_root long"
)
_POSTING_SCHEMA = f"{_HOME_FIELD}, shingle long, roomy boolean, root long, node long, size long, room long"


def tiles_to_visit(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Pair each ``stray`` node with the other tiles that may contain a match with a different root.

    ``texts`` must have ``node``, ``root``, ``stray``, ``text`` and ``home``, which identifies a tile
    of bounded size. Returns ``node`` and the candidate tile as ``home``.
    """
    postings = materialize(
        _post_rarest(texts, _find_shared_shingles(texts, similarity), similarity)
    )
    join_keys = ["shingle", "roomy"]
    probes = materialize(_select_probes(postings))
    tile_bounds = postings.groupBy(*join_keys, col("home").alias("host")).agg(
        F.min("size").alias("smallest"),
        F.max("room").alias("widest"),
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
        bool_and(isnotnull("node")).alias("only_strays"),
    )
    probed_tiles = tile_bounds.join(probes.groupBy(join_keys).count(), join_keys)
    # When both texts are ``stray``, probe only from the lower tile to avoid symmetric duplicates.
    home, host = col("home"), col("host")
    should_probe = when(col("only_strays"), home < host).otherwise(home != host)
    has_other_root = ~col("root").eqNullSafe(col("only_root"))
    candidates = broadcast_or_salted_join(
        probes, probed_tiles, join_keys, "node"
    ).filter(should_probe & has_other_root & _within_bounds())
    return candidates.select("node", host.alias("home")).distinct()


def _within_bounds() -> Column:
    return (col("smallest") <= col("room")) & (col("size") <= col("widest"))


def _find_shared_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each tile's shingles that span multiple tiles and roots, with their global frequency."""
    tile_counts = materialize(_tally_shingles(texts, similarity.shingle_words))
    totals = tile_counts.groupBy("shingle").agg(
        F.sum("holders").alias("frequency"),
        count("*").alias("count"),
        (F.min("low_root") != F.max("high_root")).alias("split"),
    )
    shared_shingles = materialize(totals.filter(col("split") & (col("count") > 1)))
    shared_by_tile = salted_join(tile_counts, shared_shingles, ["shingle"], "home")
    return shared_by_tile.select("home", "shingle", "frequency")


def _tally_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def count_shingles(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(tile["text"], shingle_words)
        roots = np.repeat(tile["root"].to_numpy(), shingle_sets.sizes)
        occurrences = pa.table(
            {"shingle": shingle_sets.hashes.view(np.int64), "root": roots}
        )
        aggregations = [("root", "count"), ("root", "min"), ("root", "max")]
        totals = occurrences.group_by("shingle", use_threads=False).aggregate(
            aggregations
        )
        renamed = totals.rename_columns(["shingle", "holders", "low_root", "high_root"])
        return _with_home_column(tile, renamed)

    return (
        texts.select("home", "root", "text")
        .groupBy("home")
        .applyInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA)
    )


def _post_rarest(
    texts: DataFrame, shared_shingles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build postings for the shingles that pass the prefix filter. ``node`` is null unless ``stray``."""
    percent = similarity.percent

    def build_postings(tile: pa.Table, shingles: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(tile["text"], similarity.shingle_words)
        sorted_shingles = shingles.sort_by(
            [("frequency", "ascending"), ("shingle", "ascending")]
        )["shingle"]
        ranks = (
            pc.index_in(shingle_sets.hashes.view(np.int64), sorted_shingles)
            .fill_null(-1)
            .to_numpy()
        )
        packed_keys = np.sort(
            (arrays.segment_ids(shingle_sets.offsets) << 32 | ranks)[ranks >= 0]
        )
        rows = packed_keys >> 32
        ranks = packed_keys & 0xFFFFFFFF
        max_overlap = np.searchsorted(rows, rows, "right") - np.arange(len(rows))
        size = shingle_sets.sizes[rows]
        max_match_size = max_overlap * (100 + percent) // percent - size
        keys = {
            "shingle": sorted_shingles.take(ranks),
            "roomy": size <= max_match_size,
            "root": tile["root"].take(rows),
            "node": pc.if_else(tile["stray"], tile["node"], None).take(rows),
        }
        postings = pa.table(keys | {"size": size, "room": max_match_size}).filter(
            100 * max_overlap >= percent * size
        )
        aggregations = [("size", "min"), ("room", "max")]
        bounds = postings.group_by(list(keys), use_threads=False).aggregate(
            aggregations
        )
        return _with_home_column(tile, bounds.rename_columns([*keys, "size", "room"]))

    tiles = texts.select("home", "node", "root", "stray", "text").groupBy("home")
    return tiles.cogroup(shared_shingles.groupBy("home")).applyInArrow(
        build_postings, _POSTING_SCHEMA
    )


def _select_probes(postings: DataFrame) -> DataFrame:
    """Return the ``stray`` postings that are within the bounds of their shingle's posting list.

    In the result, ``roomy`` is the value to match on the other side of the join.
    """
    within_own_bound = col("roomy")
    shingle_bounds = postings.groupBy("shingle").agg(
        F.min(when(within_own_bound, col("size"))).alias("smallest"),
        F.max("room").alias("widest"),
        count("node").alias("count"),
    )
    candidate_shingles = shingle_bounds.filter(
        col("smallest").isNotNull() & (col("count") > 0)
    )
    probes = broadcast_or_salted_join(
        postings.filter(col("node").isNotNull()),
        candidate_shingles,
        ["shingle"],
        "node",
    )
    target_flag = explode(array_distinct(array(lit(True), ~within_own_bound)))
    return (
        probes.filter(_within_bounds())
        .withColumn("roomy", target_flag)
        .select(postings.columns)
    )


def _with_home_column(tile: pa.Table, rows: pa.Table) -> pa.Table:
    return rows.add_column(0, "home", tile["home"].take(np.zeros(len(rows), np.int64)))
