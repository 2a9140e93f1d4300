"""Audit vocabulary divergence between the sources of a corpus, per language.

For each source, every term in its language's vocabulary gets a smoothed relative frequency, or
*share*, in integer parts per billion. Two shares ``p`` and ``q`` contribute ``(p - q)^2 / (p + q)``,
rounded down. Summed over the terms this is the triangular discrimination of Topsoe, "Some
inequalities for information divergence and related measures of discrimination" (2000). All
arithmetic is on integers, so results are exact.

Terms are shuffled as the digests of :mod:`barlytics.llm.term_digests`. Their text is joined back
only for each source's top terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from barlytics.llm.documents import text_or_empty
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.llm.term_digests import DIGEST_BITS, TERM_KEY, TermCounts, count_terms
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.partitioning import hash_bucket, explode_buckets
from barlytics.session import materialize

SHARE_SCALE = 1_000_000_000
TILE_SOURCES = 64
TILE_TERMS = 1_024

_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class AuditSettings:
    """Vocabulary, smoothing and reporting settings for an audit.

    A language's vocabulary holds the terms found in at least ``min_documents`` of its documents.
    ``smoothing`` is added to each count. Up to ``top_terms`` terms are reported per source.
    ``digest_bits`` does not affect the results.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    digest_bits: int = DIGEST_BITS

    def __post_init__(self) -> None:
        if (
            min(self.min_documents, self.smoothing, self.top_terms, self.digest_bits)
            < 1
        ):
            raise ValueError("every setting of an audit must be at least 1")


def audit_sources(
    documents: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Rank pairwise divergences and overused terms for each ``lang`` and ``source`` combination.

    Where ``part`` is "pair", ``item`` is another source in the language and ``value`` is their
    divergence, which is 0 if the vocabulary is empty. Where it is "term", ``item`` is one of the
    terms that the source overuses most relative to the language overall. ``rank`` starts at 1 and
    orders by descending value, with ties broken by item in UTF-8 byte order.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A null ``text``,
    ``lang`` or ``source`` is treated as empty, and a source without terms still gets its pairs.
    Long texts and terms are not truncated. Duplicate rows are each counted. Other columns,
    including the id, are ignored regardless of name. Empty input gives an empty result.
    """
    texts = documents.select([text_or_empty(name) for name in (*_GROUP_KEYS, "text")])
    counts = count_terms(texts, settings.min_documents, settings.digest_bits)
    groups = materialize(_compute_source_stats(texts, counts, settings.smoothing))
    shares = broadcast_or_salted_join(
        counts.by_source, groups, _GROUP_KEYS, "digest"
    ).withColumns(
        {
            "share": _smoothed_share(col("occurrences"), "total", settings.smoothing),
            "usual": _smoothed_share(
                col("in_language"), "language_total", settings.smoothing
            ),
        }
    )
    pairs = _rank_items("pair", _pair_divergences(shares, groups))
    terms = _rank_items(
        "term", _overused_terms(shares, counts.vocabulary, settings.top_terms)
    )
    return pairs.union(terms.filter(col("rank") <= settings.top_terms))


def _compute_source_stats(
    texts: DataFrame, counts: TermCounts, smoothing: int
) -> DataFrame:
    """Compute each source's ``total`` and distinct ``count`` of terms, plus its language's totals.

    ``absent`` is the source's smoothed share for a term it never uses. Each language's sources are
    hashed into ``blocks`` blocks, and ``block`` is the one assigned to this source.
    """
    term_counts = counts.by_source.select(*_GROUP_KEYS, "occurrences")
    groups = materialize(
        term_counts.unionByName(texts.select(_GROUP_KEYS), allowMissingColumns=True)
        .groupBy(_GROUP_KEYS)
        .agg(F.sum("occurrences").alias("total"), count("occurrences").alias("count"))
    )
    vocab_stats = counts.vocabulary.groupBy("lang").agg(
        count("*").alias("terms"), F.sum("occurrences").alias("language_total")
    )
    lang_stats = groups.groupBy("lang").count().join(vocab_stats, "lang", "left")
    joined = broadcast_or_salted_join(
        groups.withColumnRenamed("count", "used"), lang_stats, ["lang"], "source"
    )
    num_blocks = ceil(col("count") / TILE_SOURCES)
    block_cols = {
        "blocks": num_blocks,
        "block": hash_bucket("source", num_blocks),
        "count": col("used"),
    }
    absent_share = _smoothed_share(lit(0), "total", smoothing)
    return (
        joined.fillna(0).withColumns(block_cols | {"absent": absent_share}).drop("used")
    )


def _smoothed_share(occurrences: Column, total: str, smoothing: int) -> Column:
    """Compute the smoothed share, using decimals where the scaled count would overflow 64 bits."""
    smoothed = occurrences.cast("long") + smoothing
    denominator = greatest(col(total) + smoothing * col("terms"), lit(1))
    long_share = call_function("div", smoothed * SHARE_SCALE, denominator)
    decimal_share = call_function(
        "div", smoothed.cast("decimal(19, 0)") * SHARE_SCALE, denominator
    )
    return 1 + when(smoothed < 2**63 // SHARE_SCALE, long_share).otherwise(
        decimal_share
    )


def _divergence_term(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def _rank_items(part: str, items: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _overused_terms(shares: DataFrame, vocabulary: DataFrame, top_n: int) -> DataFrame:
    """Return each source's ``top_n`` overused terms with their text, plus any tied at the cutoff."""
    value = _divergence_term(col("share"), col("usual")).alias("value")
    overused = shares.filter("share > usual").select(
        *_GROUP_KEYS, "digest", "count", value
    )
    rank = row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(desc("value")))
    top_ranked = overused.withColumn("place", rank).filter(col("place") <= top_n)
    cutoffs = top_ranked.groupBy(*_GROUP_KEYS, "count").agg(
        F.min("value").alias("cutoff")
    )
    with_cutoffs = broadcast_or_salted_join(
        overused.drop("count"), cutoffs, _GROUP_KEYS, "digest"
    )
    candidates = materialize(with_cutoffs.filter(col("value") >= col("cutoff")))
    term_lookup = vocabulary.select(*TERM_KEY, col("term").alias("item"))
    return term_lookup.join(broadcast_if_small(candidates), TERM_KEY)


def _pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute pairwise source divergences by summing partial results over tiles.

    A tile covers two blocks of sources and one bucket of their language's terms. It has a row per
    term that a source uses, plus a placeholder row with a null digest for each of its sources.
    """
    num_buckets = greatest(ceil(col("terms") / TILE_TERMS), lit(1))
    term_rows = shares.withColumn("bucket", hash_bucket("digest", num_buckets))
    placeholder_rows = groups.withColumn("bucket", explode_buckets(num_buckets))
    tiles = (
        term_rows.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("facing", explode_buckets(col("blocks")))
        .select(
            *_GROUP_KEYS,
            "bucket",
            "block",
            "facing",
            "digest",
            "share",
            "absent",
            "terms",
        )
        .groupBy(
            "lang", "bucket", least("block", "facing"), greatest("block", "facing")
        )
    )
    partial_sums = tiles.applyInArrow(
        _sum_tile, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _sum_tile(tile: pa.Table) -> pa.Table:
    """Compute one tile's partial divergence for each pair of sources.

    Bucket 0 adds a baseline that treats every term as absent from both sources. Each tile then
    replaces that baseline with the actual contribution of its own terms.
    """
    source_idx = tile["source"].combine_chunks().dictionary_encode().indices.to_numpy()
    sources = tile.take(np.unique(source_idx, return_index=True)[1])
    absent = sources["absent"].to_numpy()
    baseline = (absent[:, None] - absent) ** 2 // (absent[:, None] + absent)

    has_digest = tile["digest"].is_valid().to_numpy()
    digests, term_idx = np.unique(
        tile["digest"].filter(has_digest).to_numpy(), return_inverse=True
    )
    shares = np.repeat(absent[:, None], len(digests), axis=1)
    shares[source_idx[has_digest], term_idx] = (
        tile["share"].filter(has_digest).to_numpy()
    )
    sums = np.array(
        [((row - shares) ** 2 // (row + shares)).sum(axis=1) for row in shares]
    )
    num_baseline_terms = 0 if tile["bucket"][0].as_py() else tile["terms"][0].as_py()
    sums += baseline * (num_baseline_terms - len(digests))

    pair_mask = sources["facing"].to_numpy()[:, None] == sources["block"].to_numpy()
    left, right = np.nonzero(pair_mask & ~np.eye(len(sources), dtype=bool))
    pairs = (
        sources.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", sources["source"].take(right))
    )
    return pairs.append_column("value", pa.array(sums[left, right]))
