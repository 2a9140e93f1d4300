"""History of vendor revisions to each bar across overlapping downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, min_by, struct

from barlytics.functions.series import SeriesSpec
from barlytics.operators import ordering
from barlytics.operators.feed import to_dated_rows
from barlytics.session import materialize
from barlytics.sources.schemas import BAR_KEY, VALUE_COLUMNS

_OBSERVATIONS_BY_BAR = SeriesSpec(BAR_KEY, "feed_seq")
_BLOCKS_BY_BAR = SeriesSpec(BAR_KEY, "block")


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Return one row per bar version with its values, validity interval and observation count.

    Consecutive observations with equal values form one version (SCD Type 2). A bar can have any
    number of observations, so skewed keys are split into blocks whose versions are then merged.
    """
    rows = to_dated_rows(feed)
    non_skewed_rows, skewed_rows = ordering.split_by_skew(
        rows.distinct(), ordering.find_skewed_keys(rows, BAR_KEY)
    )
    versions = _collapse_into_versions(non_skewed_rows, _OBSERVATIONS_BY_BAR)
    if skewed_rows is None:
        return versions
    blocks = ordering.assign_window_blocks(skewed_rows, BAR_KEY, ["feed_seq"])
    block_versions = materialize(
        _collapse_into_versions(blocks, _OBSERVATIONS_BY_BAR.split_by("block"))
    )
    return versions.unionByName(_merge_block_versions(block_versions))


def _collapse_into_versions(observations: DataFrame, series: SeriesSpec) -> DataFrame:
    values = struct(*VALUE_COLUMNS)
    window_cols = {
        "is_new": ~values.eqNullSafe(series.previous(values)),
        "next_sighting": series.following("fetched_at"),
    }
    return (
        observations.withColumns(window_cols)
        .withColumn("version", count_if("is_new").over(series.so_far).cast("int"))
        .groupBy(*series.keys, "version", *VALUE_COLUMNS)
        .agg(
            min_by("fetched_at", "feed_seq").alias("valid_from"),
            max_by("next_sighting", "feed_seq").alias("valid_to"),
            count("*").alias("sightings"),
        )
    )


def _merge_block_versions(versions: DataFrame) -> DataFrame:
    """Renumber versions across a bar's blocks and merge those split by a block boundary."""
    return (
        versions.join(_compute_block_offsets(versions), [*BAR_KEY, "block"])
        .withColumn("version", (col("offset") + col("version")).cast("int"))
        .groupBy(*BAR_KEY, "version", *VALUE_COLUMNS)
        .agg(
            min_by("valid_from", "block").alias("valid_from"),
            max_by(coalesce("valid_to", "next_block_from"), "block").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )


def _compute_block_offsets(versions: DataFrame) -> DataFrame:
    values = struct(*VALUE_COLUMNS)
    is_continuation = col("first_values").eqNullSafe(
        _BLOCKS_BY_BAR.previous("last_values")
    )
    window_cols = {
        "new_versions": col("versions") - is_continuation.cast("int"),
        "next_block_from": _BLOCKS_BY_BAR.following("block_from"),
    }
    offset = F.sum("new_versions").over(_BLOCKS_BY_BAR.so_far) - col("versions")
    return (
        versions.groupBy(*BAR_KEY, "block")
        .agg(
            min_by(values, "version").alias("first_values"),
            max_by(values, "version").alias("last_values"),
            min_by("valid_from", "version").alias("block_from"),
            F.max("version").alias("versions"),
        )
        .withColumns(window_cols)
        .select(*BAR_KEY, "block", offset.alias("offset"), "next_block_from")
    )
