"""Jobs that train and persist models."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from barlytics.models import direction, factors, regimes, volatility
from barlytics.models.examples import BIAS_LENGTHS, TEST_START
from barlytics.operators.correlation import build_return_vectors
from barlytics.plans.backtest import indicators_in_range
from barlytics.session import materialize
from barlytics.sources.versioned import publish

log = logging.getLogger(__name__)


def train_direction_model(
    bars: DataFrame, out: str, test_start: date = TEST_START
) -> DataFrame:
    """Fit and save the direction model, and return the test set scored by the saved model.

    The ``evaluation`` table records the model path, its test loss and the loss of a baseline that
    always predicts the training set's positive rate. If the training set does not contain both
    classes, no model is trained and the result is empty.
    """
    examples = materialize(
        direction.build_direction_examples(indicators_in_range(bars, BIAS_LENGTHS))
    )
    is_train = col("known_on") < test_start
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    base_cols = ("symbol", "trade_date", "went_up")

    positive_rate = train_df.select(avg(col("went_up").cast("double"))).first()[0]
    if positive_rate in (None, 0, 1):
        log.warning("the examples before %s do not hold both outcomes", test_start)
        return test_df.filter(lit(False)).select(
            *base_cols, lit(0.5).alias("probability")
        )

    model_path = f"{out}/models/{uuid.uuid4().hex}"
    direction.fit_direction_model(train_df).save(model_path)
    probability = direction.up_probability(LogisticRegressionModel.load(model_path))
    scored = test_df.select(*base_cols, probability.alias("probability"))
    evaluation = scored.select(
        lit(model_path).alias("model"),
        F.count("*").alias("test_rows"),
        direction.log_loss(col("probability")).alias("test_loss"),
        direction.log_loss(lit(positive_rate)).alias("constant_guess_loss"),
    )
    publish(evaluation, f"{out}/evaluation")
    return scored


def train_regime_model(bars: DataFrame, out: str) -> DataFrame:
    """Assign each contract-month to a regime, and publish the regime centroids as ``centres``."""
    assignments = regimes.assign_regimes(
        materialize(regimes.compute_monthly_features(bars))
    )
    publish(regimes.compute_regime_centroids(assignments), f"{out}/centres")
    return assignments


def learn_factors(
    bars: DataFrame, out: str, count: int = factors.NUM_FACTORS
) -> DataFrame:
    """Fit market factors, publish ``movements``, ``shares`` and ``weights``, and return weights."""
    model = factors.fit_factors(bars, count)
    publish(model.movements, f"{out}/movements")
    explained_variance = publish(model.shares, f"{out}/shares").select(
        "factor", "share"
    )
    log.info(
        "share of variance by factor: %s", dict(sorted(explained_variance.collect()))
    )
    return publish(model.weights, f"{out}/weights")


def learn_margin_rates(
    bars: DataFrame, out: str, coverage: float = volatility.COVERAGE
) -> DataFrame:
    """Publish and return ``margin_rates``, with each contract's volatility model and rate."""
    rates = volatility.forecast_margin_rates(build_return_vectors(bars), coverage)
    return publish(rates, f"{out}/margin_rates")
