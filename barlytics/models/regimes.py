"""Market regimes: k-means on contracts' monthly trend and volatility.

Clusters are initialized from the four quadrants around the two medians instead of random points.
The result is therefore deterministic and fits at least as well as that median split. Each iteration
is one aggregation, and only the four centroids are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    trunc,
)

from barlytics.functions.numeric import sum_columns, finite
from barlytics.operators.indicators import with_daily_returns
from barlytics.operators.ordering import exact_median

NUM_REGIMES = 4
MIN_MONTHLY_RETURNS = 10

# Volatility comes first so that sorting the centroids numbers the regimes by ascending volatility.
FEATURES = ("volatility", "mean_return")

# K-means has converged once an iteration would reassign at most this fraction of the months.
MAX_REASSIGNED_FRACTION = 0.01

_MAX_PASSES = 300
_SAME_POINT_TOLERANCE = 1e-24

Point = tuple[float, ...]


@dataclass(frozen=True)
class RegimeModel:
    """Centroids in unscaled feature units, and the standard deviation that scales each feature."""

    centres: tuple[Point, ...]
    spreads: Point

    def distances(self) -> Column:
        """Return the row's squared distance to each centroid."""
        centroids = lit([list(centroid) for centroid in self.centres]).cast(
            "array<array<double>>"
        )

        def squared_distance(centroid: Column) -> Column:
            diffs = [
                (col(name) - centroid[i]) / self.spreads[i]
                for i, name in enumerate(FEATURES)
            ]
            return sum_columns(diff * diff for diff in diffs)

        return transform(centroids, squared_distance)

    def nearest(self) -> Column:
        """Return the index of the centroid nearest to the row."""
        distances = self.distances()
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def compute_monthly_features(bars: DataFrame) -> DataFrame:
    """Compute the mean and stddev of daily returns for each symbol-month with enough returns."""
    return (
        with_daily_returns(bars)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            finite(avg("daily_return")).alias("mean_return"),
            finite(stddev_samp("daily_return")).alias("volatility"),
            count("daily_return").alias("returns"),
        )
        .filter(col("returns") >= MIN_MONTHLY_RETURNS)
        .drop("returns")
    )


def assign_regimes(monthly_features: DataFrame) -> DataFrame:
    """Add ``regime``, from 0 (least volatile) to 3. ``monthly_features`` should be materialized.

    Raises ``ArithmeticError`` if k-means does not converge.
    """
    points = monthly_features.select(*FEATURES).dropna()
    stddevs = points.select([stddev_pop(name) for name in FEATURES]).first()
    if stddevs[0] is None:
        return monthly_features.withColumn("regime", lit(None).cast("int"))
    model = RegimeModel((), tuple(stddev or 1.0 for stddev in stddevs))

    cluster = _median_quadrant(points)
    centroids, _ = _update_centroids(points, cluster, cluster)
    for _ in range(_MAX_PASSES):
        model = _reseed_empty_clusters(
            points, replace(model, centres=tuple(centroids.values()))
        )
        labels = lit(
            [
                *centroids,
                *(label for label in range(NUM_REGIMES) if label not in centroids),
            ]
        )
        next_cluster = labels[model.nearest()]
        next_centroids, reassigned_fraction = _update_centroids(
            points, next_cluster, cluster
        )
        if reassigned_fraction <= MAX_REASSIGNED_FRACTION and len(centroids) == len(
            model.centres
        ):
            break
        cluster, centroids = next_cluster, next_centroids
    else:
        raise ArithmeticError(
            f"the regimes have not settled after {_MAX_PASSES} passes"
        )
    labels_by_volatility = lit(sorted(centroids, key=centroids.get))
    return monthly_features.withColumn(
        "regime", (array_position(labels_by_volatility, cluster) - 1).cast("int")
    )


def compute_regime_centroids(assignments: DataFrame) -> DataFrame:
    """Return each regime's row count and feature means."""
    means = [avg(name).alias(name) for name in FEATURES]
    return assignments.groupBy("regime").agg(count("*").alias("months"), *means)


def _median_quadrant(points: DataFrame) -> Column:
    values = points.unpivot([], list(FEATURES), "feature", "value")
    medians = dict(exact_median(values, ["feature"], "value").collect())
    return sum_columns(
        (col(name) > medians[name]).cast("int") * 2**bit
        for bit, name in enumerate(FEATURES)
    )


def _update_centroids(
    points: DataFrame, cluster: Column, before: Column
) -> tuple[dict[int, Point], float]:
    """Return each cluster's centroid and the fraction of rows reassigned relative to ``before``."""
    rows = (
        points.withColumns({"cluster": cluster, "before": before})
        .groupBy("cluster")
        .agg(
            array(*map(avg, FEATURES)).alias("mean"),
            count("*").alias("members"),
            count_if(col("cluster") != col("before")).alias("moved"),
        )
        .collect()
    )
    centroids = {row.cluster: tuple(row.mean) for row in sorted(rows)}
    return centroids, sum(row.moved for row in rows) / sum(row.members for row in rows)


def _reseed_empty_clusters(points: DataFrame, model: RegimeModel) -> RegimeModel:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while len(model.centres) < NUM_REGIMES:
        nearest_distance = array_min(model.distances())
        distance, *point = points.select(
            F.max(struct(nearest_distance, *FEATURES))
        ).first()[0]
        if distance <= _SAME_POINT_TOLERANCE:
            break
        model = replace(model, centres=(*model.centres, tuple(point)))
    return model
