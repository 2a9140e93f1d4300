"""Logistic regression, pooled over all contracts, predicting whether the next close is higher."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, log, when

from barlytics.functions.numeric import sum_columns
from barlytics.functions.series import SeriesSpec
from barlytics.models.examples import BIAS_COLUMNS, BIAS_LENGTHS, with_next_bar
from barlytics.operators.indicators import pct_change
from barlytics.operators.strategies import Strategy

FEATURES = ("pct_change", *BIAS_COLUMNS)

# Features are clipped to this magnitude so that a bad price cannot dominate the fit.
FEATURE_CLIP_LIMIT = 0.2

# Each yearly model is trained on the labels from this many preceding years.
TRAINING_YEARS = 3

# Signal only when the probability is more than this far from 0.5, since each trade has costs.
CONFIDENCE_MARGIN = 0.02

_PROBABILITY_EPSILON = 1e-12
_MAX_CONCURRENT_FITS = 4


def build_direction_examples(indicators: DataFrame) -> DataFrame:
    """Return bars with all features and a next close, labelled with ``went_up`` and ``moved``."""
    next_close = col("next_close")
    close = col("close")
    return (
        with_next_bar(indicators)
        .dropna(subset=[*FEATURES, "next_close"])
        .select(
            "symbol",
            "trade_date",
            "known_on",
            *FEATURES,
            (next_close > close).alias("went_up"),
            (next_close != close).alias("moved"),
        )
    )


def fit_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit an unregularized logistic regression. ``examples`` must contain both classes."""
    training_df = examples.select(
        col("went_up").cast("double").alias("label"),
        array_to_vector(array(*_clipped_features())).alias("features"),
    )
    return LogisticRegression(regParam=0.0, tol=1e-7).fit(training_df)


def up_probability(model: LogisticRegressionModel) -> Column:
    """Return the prediction as a column expression: never 0 or 1, and null if any feature is."""
    return _logistic_probability(_coefficients(model))


def _coefficients(model: LogisticRegressionModel) -> Column:
    return lit([*model.coefficients.toArray().tolist(), model.intercept])


def _logistic_probability(coefficients: Column) -> Column:
    inputs = [*_clipped_features(), lit(1.0)]
    log_odds = sum_columns(value * coefficients[i] for i, value in enumerate(inputs))
    return _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) / (1 + exp(-log_odds))


def log_loss(probability: Column) -> Column:
    """Aggregate the mean log loss (natural log) of ``probability`` against ``went_up``."""
    return avg(-log(when(col("went_up"), probability).otherwise(1 - probability)))


def fit_yearly_models(
    examples: DataFrame, training_years: int = TRAINING_YEARS
) -> dict[int, LogisticRegressionModel]:
    """Fit one walk-forward model per year, using only labels known before that year began.

    Unchanged closes are excluded, since they favour neither direction. ``examples`` is scanned once
    per model, so it should be materialized.
    """
    moves = examples.filter("moved").withColumn("year", F.year("known_on"))
    year_labels = {
        tuple(row) for row in moves.select("year", "went_up").distinct().collect()
    }

    def has_both_classes(year: int) -> bool:
        return (
            len(
                {
                    label
                    for label_year, label in year_labels
                    if year - training_years <= label_year < year
                }
            )
            == 2
        )

    def fit_year(year: int) -> LogisticRegressionModel:
        in_training_window = col("year").between(year - training_years, year - 1)
        return fit_direction_model(moves.filter(in_training_window))

    years = sorted(filter(has_both_classes, {year for year, _ in year_labels}))
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        return dict(zip(years, pool.map(fit_year, years)))


def build_model_strategy(
    models: dict[int, LogisticRegressionModel],
    confidence_margin: float = CONFIDENCE_MARGIN,
) -> Strategy:
    """Build a strategy that trades each year's predictions. Years with no model emit no signal."""

    def generate_signals(bars: DataFrame, series: SeriesSpec) -> DataFrame:
        year = F.year(series.time)
        yearly_coefficients = [
            when(year == key, _coefficients(model)) for key, model in models.items()
        ]
        margin = col("probability") - 0.5
        return (
            pct_change(bars, series)
            .withColumn(
                "coefficients",
                coalesce(*yearly_coefficients, lit(None).cast("array<double>")),
            )
            .withColumn("probability", _logistic_probability(col("coefficients")))
            .withColumn(
                "signal",
                when(margin > confidence_margin, 1).when(
                    margin < -confidence_margin, -1
                ),
            )
        )

    return Strategy(generate_signals, BIAS_LENGTHS)


def _clipped_features() -> list[Column]:
    limit = FEATURE_CLIP_LIMIT
    return [
        when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
        for value in map(col, FEATURES)
    ]
