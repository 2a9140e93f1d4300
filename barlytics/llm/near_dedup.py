"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are collapsed to one representative.
2. Each representative is indexed by the coordinate-value pairs of its signature. Two signatures
   that collide in ``t`` of ``k`` coordinates share one of their ``k - t + 1`` rarest pairs, their
   *prefix*. Most texts have no shared pair in their prefix and are pruned here.
3. The most central text of a posting list is its *hub*, and lists are grouped by hub. Each group is
   partitioned into tiles of bounded size, with the hub replicated to every tile. One task per tile
   merges the lists, skips already connected pairs, counts collisions and verifies links on the full
   sets. This connects a cluster of near duplicates in linear time, regardless of its size.
4. A list is then resolved if it fits in one tile or is a single component. The remaining lists hold
   texts too similar for signatures to distinguish, such as pages generated from one template. Exact
   bounds from :mod:`barlytics.llm.overlap_bounds` identify the few tiles that may still contain a
   match for such a text, and it is compared only against those.

Tiles return spanning forests, so document pairs are never shuffled. Shingles are compared as
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from barlytics.llm import arrays
from barlytics.llm.documents import (
    limit_arrow_batch_size,
    filter_documents,
    keyed_texts,
)
from barlytics.llm.joins import broadcast_or_salted_join, salted_join
from barlytics.llm.minhash import ShingleSets, SimilaritySettings, link_tile
from barlytics.llm.overlap_bounds import tiles_to_visit
from barlytics.operators.components import connected_components
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.partitioning import hash_bucket, explode_buckets
from barlytics.session import materialize, new_work_folder, write_pass

TEXTS_PER_TILE = 128

_SHINGLES_PER_TEXT = 2048
_SKETCH_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary,"
    " signature array<long>"
)
_FOREST_SCHEMA = "node long, root long"


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Cluster near duplicates; return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest
    id in the row's connected component, and the row with that id is kept. Null ids sort last.

    Null texts and texts with no words are never linked, and very long texts are compared in full.
    Every input row is returned, including duplicates, and exactly one row per component is kept.
    Other columns are ignored regardless of their names. Empty input gives empty output.

    ``tile_texts`` sets the tile size, with a long text counting as several. It does not affect the
    result.
    """
    components = _find_components(documents, similarity, tile_texts)
    return components.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    return filter_documents(
        documents, _find_components(documents, similarity, TEXTS_PER_TILE)
    )


def _find_components(
    documents: DataFrame, similarity: SimilaritySettings, tile_texts: int
) -> DataFrame:
    texts = limit_arrow_batch_size(keyed_texts(documents))
    sketches = texts.mapInArrow(
        partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
    )
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))

    non_empty = sketches.filter(col("n_shingles") > 0)
    exact_duplicates = materialize(_link_identical_sets(non_empty))
    representatives = non_empty.join(
        broadcast_if_small(exact_duplicates), "node", "anti"
    )
    load = greatest(lit(1.0), col("n_shingles") / _SHINGLES_PER_TEXT) / tile_texts
    candidates = _build_prefixes(representatives, similarity.min_matches).join(
        sketches, "node"
    )
    candidates = materialize(candidates.withColumn("load", load))
    candidate_texts = materialize(_with_texts(candidates, texts))

    postings = materialize(_postings_with_hubs(candidates))
    assignments = materialize(_assign_tiles(postings))
    tiled = candidate_texts.join(assignments, "node").withColumn("root", col("node"))
    roots = connected_components(_link_tiles(tiled, struct("hub", "part"), similarity))

    unresolved = materialize(_find_unresolved_nodes(postings, assignments, roots))
    if not unresolved.isEmpty():
        roots = _link_across_tiles(
            candidate_texts.join(unresolved, "node"), roots, similarity
        )
    return _assign_component_ids(sketches, _compose_forests(exact_duplicates, roots))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slices(batch["text"]):
            sets = ShingleSets.of(batch["text"][rows], similarity.shingle_words)
            offsets = arrays.lengths_to_offsets(
                (sets.sizes > 0) * similarity.coordinates
            ).astype(np.int32)
            signatures = sets.signatures(similarity.coordinates).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"][rows],
                    "n_shingles": sets.sizes,
                    "fingerprint": [bits.tobytes() for bits in sets.fingerprints()],
                    "signature": pa.ListArray.from_arrays(offsets, signatures),
                }
            )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to ``root``, the smallest node with the same shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("root"), count("*").alias("count")
    )
    duplicates = broadcast_or_salted_join(
        sketches, groups.filter(col("count") > 1), ["fingerprint"], "node"
    )
    return duplicates.filter(col("node") != col("root")).select("node", "root")


def _build_prefixes(sketches: DataFrame, min_matches: int) -> DataFrame:
    """Return the nodes that can reach ``min_matches``, with the shared tokens of their prefix."""
    postings = sketches.select("node", explode("signature").alias("token"))
    token_counts = postings.groupBy("token").count()
    shared_postings = salted_join(
        postings, materialize(token_counts.filter(col("count") > 1)), ["token"], "node"
    )
    nodes = shared_postings.groupBy("node").agg(
        sort_array(collect_list(struct("count", "token"))).alias("rarest"),
        F.sum("count").alias("collisions"),
    )
    prefix_length = size("rarest") - min_matches + 1
    prefix = F.slice("rarest.token", 1, prefix_length).alias("prefix")
    return nodes.filter(prefix_length > 0).select("node", "collisions", prefix)


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    matched = texts.join(broadcast_if_small(candidates.select("key", "node")), "key")
    node_texts = matched.select("node", "text").dropDuplicates(["node"])
    return candidates.select("node", "load", "prefix", "signature").join(
        node_texts, "node"
    )


def _postings_with_hubs(candidates: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared prefix ``token``, with the posting list's ``hub``."""
    postings = candidates.select(
        "node", "load", "collisions", explode("prefix").alias("token")
    )
    most_central = F.max(struct("collisions", "node"))["node"]
    token_hubs = postings.groupBy("token").agg(
        most_central.alias("hub"), count("*").alias("count")
    )
    shared_postings = broadcast_or_salted_join(
        postings, token_hubs.filter(col("count") > 1), ["token"], "node"
    )
    return shared_postings.select("token", "node", "load", "hub")


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Assign each ``node`` to a tile (``part`` of ``parts``) per ``hub``. Hubs go to every tile."""
    members = postings.select("hub", "node", "load").distinct()
    tile_counts = members.groupBy("hub").agg(_tile_count(), count("*").alias("count"))
    all_parts = sequence(lit(0).cast("long"), col("parts") - 1)
    hashed_part = array(hash_bucket("node", col("parts")))
    part = explode(when(col("node") == col("hub"), all_parts).otherwise(hashed_part))
    with_tile_counts = broadcast_or_salted_join(members, tile_counts, ["hub"], "node")
    return with_tile_counts.select("hub", "node", "parts", part.alias("part"))


def _tile_count() -> Column:
    return ceil(F.sum("load")).alias("parts")


def _find_unresolved_nodes(
    postings: DataFrame, assignments: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the nodes of posting lists that span multiple tiles and multiple components.

    Each node has its ``root`` and ``home``, its tile in its largest hub group. ``stray`` is true
    unless the node is connected to the hubs of all these lists. Every missing edge has at least one
    ``stray`` endpoint.
    """
    multi_tile = assignments.filter((col("parts") > 1) & (col("node") != col("hub")))
    root_lookup = broadcast_if_small(roots)
    with_roots = multi_tile.join(root_lookup, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    hubs = (
        multi_tile.groupBy("hub")
        .count()
        .join(root_lookup.toDF("hub", "hub_root"), "hub", "left")
    )
    is_disconnected = col("root") != coalesce("hub_root", "hub")
    members = (
        broadcast_or_salted_join(with_roots, hubs, ["hub"], "node")
        .withColumn("stray", is_disconnected)
        .drop("count")
    )
    member_postings = materialize(members.join(postings, ["hub", "node"]))
    token_stats = member_postings.groupBy("token").agg(
        (F.min("root") != F.max("root")).alias("split"), count("*").alias("count")
    )
    largest_group = F.max(struct("parts", "hub", "part"))
    return (
        broadcast_or_salted_join(
            member_postings, token_stats.filter("split"), ["token"], "node"
        )
        .groupBy("node", "root")
        .agg(
            largest_group.dropFields("parts").alias("home"),
            bool_or("stray").alias("stray"),
        )
    )


def _link_across_tiles(
    unresolved: DataFrame, roots: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Probe the tiles that may hold a match for each ``stray`` node; return updated ``roots``."""
    work_dir = new_work_folder(roots.sparkSession, "strays")
    unresolved = write_pass(unresolved, f"{work_dir}/texts")
    probes = write_pass(tiles_to_visit(unresolved, similarity), f"{work_dir}/visits")
    if probes.isEmpty():
        return roots
    probe_texts = probes.join(unresolved.drop("home"), "node")
    tile_counts = probe_texts.groupBy("home").agg(
        _tile_count(), count("*").alias("count")
    )
    probe_side = broadcast_or_salted_join(probe_texts, tile_counts, ["home"], "node")
    probe_side = probe_side.withColumn("part", hash_bucket("node", col("parts")))
    build_side = unresolved.join(tile_counts, "home").withColumn(
        "part", explode_buckets(col("parts"))
    )
    edges = _link_tiles(
        build_side.unionByName(probe_side), struct("home", "part"), similarity
    )
    return _compose_forests(roots, connected_components(edges))


def _link_tiles(
    tiled: DataFrame, tile_key: Column, similarity: SimilaritySettings
) -> DataFrame:
    def link(rows: pa.Table) -> pa.Table:
        return link_tile(rows.sort_by("root"), similarity)

    rows = tiled.select(tile_key.alias("tile"), "root", "prefix", "signature", "text")
    return rows.groupBy("tile").applyInArrow(link, _FOREST_SCHEMA)


def _compose_forests(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two ``node``, ``root`` forests, where ``second`` links some roots of ``first``."""
    root_mapping = (
        first.groupBy("root").count().join(second.toDF("root", "top"), "root")
    )
    remapped = broadcast_or_salted_join(first, root_mapping, ["root"], "node", "left")
    return remapped.select("node", coalesce("top", "root").alias("root")).union(second)


def _assign_component_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each component with its smallest ``doc_id`` and flag the row to keep."""
    rows = sketches.join(roots, "node", "left")
    rows = materialize(
        rows.select("key", "n_shingles", "node", coalesce("root", "node").alias("root"))
    )
    sort_key = struct(
        col("key.doc_id").isNull().alias("nameless"), "key.doc_id", "node"
    )
    components = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("count")
    )
    joined = broadcast_or_salted_join(
        rows, components.filter(col("count") > 1), ["root"], "node", "left"
    )
    canonical = coalesce("first", sort_key)
    return joined.withColumns(
        {"component_id": canonical["doc_id"], "kept": canonical["node"] == col("node")}
    )
