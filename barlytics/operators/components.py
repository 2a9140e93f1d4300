"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows only logarithmically with component size, and adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from barlytics.session import materialize, new_work_folder, write_pass


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node. Roots themselves have no row in the result.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        work_dir = new_work_folder(edges.sparkSession, "components")
        current_edges = write_pass(_small_star(_large_star(current_edges)), work_dir)
    return current_edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return oriented.filter(col("node") != col("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges)
    return _canonicalize_edges(
        edges.join(min_neighbours, "node")
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node points to a single root and no root has an outgoing edge."""
    outgoing = edges.select("node", lit(1).alias("out"))
    endpoints = outgoing.union(edges.select("root", lit(0)))
    not_converged = (F.max("out") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
