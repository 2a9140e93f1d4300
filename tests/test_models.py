"""Tests for models against dense NumPy reference implementations and on held-out bars."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from barlytics.jobs import training
from barlytics.models import direction, regimes, risk_parity, significance
from barlytics.models.examples import BIAS_COLUMNS, BIAS_LENGTHS, TEST_START
from barlytics.operators import correlation
from barlytics.plans import backtest
from barlytics.queries import models as queries
from barlytics.queries import models_sql, signals_sql
from barlytics.session import materialize, write_pass
from barlytics.settings import BacktestSettings, MoneySettings
from barlytics.sources import schemas
from barlytics.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_bar_rows, make_bars_df, make_df, write_dataset


def load_labelled_indicators(data_dir: str) -> pd.DataFrame:
    pdf = run_sql(signals_sql.INDICATORS, data_dir).to_pandas()
    pdf = pdf.sort_values(["symbol", "trade_date"])
    next_bars = pdf.groupby("symbol")[["close", "pct_change", "trade_date"]].shift(-1)
    pdf = pdf.join(next_bars.add_prefix("next_")).dropna(
        subset=[*BIAS_COLUMNS, "next_close"]
    )
    return pdf.assign(trains=pdf["next_trade_date"] < TEST_START)


def with_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def test_regression_matches_closed_form_ridge_fit(spark, data_dir):
    def rmse(errors):
        return np.sqrt(np.mean(errors**2)) if len(errors) else None

    expected = {}
    examples = load_labelled_indicators(data_dir).query("close > 0 and next_close > 0")
    for symbol, rows in examples.groupby("symbol"):
        x = with_intercept(rows[list(BIAS_COLUMNS)])
        y = rows["next_pct_change"].to_numpy()
        train, test = rows["trains"], ~rows["trains"]
        if train.sum() >= 100:
            penalty = np.diag([0, 1e-6, 1e-6, 1e-6]) * train.sum()
            coefs = np.linalg.solve(
                x[train].T @ x[train] + penalty, x[train].T @ y[train]
            )
            errors = [rmse(y[test] - x[test] @ coefs), rmse(y[test] - y[train].mean())]
            expected[symbol] = approx(
                [train.sum(), test.sum(), *coefs, *errors], abs=1e-10
            )
    rows = queries.bias_return_regression(spark, data_dir).collect()
    assert {row.symbol: list(row[1:]) for row in rows} == expected


def test_direction_model_matches_newton_fit_on_held_out_bars(spark, data_dir):
    examples = load_labelled_indicators(data_dir).dropna(subset="pct_change")
    x = with_intercept(examples[list(direction.FEATURES)].clip(-0.2, 0.2))
    labels = (examples["next_close"] > examples["close"]).to_numpy()
    train = examples["trains"].to_numpy()
    coefs = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x[train] @ coefs))
        hessian = (x[train].T * p * (1 - p)) @ x[train]
        coefs += np.linalg.solve(hessian, x[train].T @ (labels[train] - p))

    actual = queries.next_bar_direction_model(spark, data_dir).toPandas()
    actual = actual.sort_values(["symbol", "trade_date"])
    assert actual["trade_date"].tolist() == examples["trade_date"][~train].tolist()
    assert actual["went_up"].tolist() == labels[~train].tolist()
    assert actual["probability"].to_numpy() == approx(
        1 / (1 + np.exp(-x[~train] @ coefs)), abs=1e-4
    )


def test_direction_model_is_not_fitted_on_single_class(spark, tmp_path):
    rising_bars = make_bars_df(spark, [100.0 + step for step in range(400)])
    split_date = rising_bars.select(F.max("trade_date") - 50).first()[0]
    assert (
        training.train_direction_model(rising_bars, str(tmp_path), split_date).count()
        == 0
    )


def trending_closes(count: int, seed: int, persistence: float) -> list[float]:
    shocks = np.random.default_rng(seed).normal(0, 0.005, count)
    returns = pd.Series(shocks).ewm(alpha=1 - persistence, adjust=False).mean()
    return (1000 * np.exp(returns.cumsum())).tolist()


def test_yearly_models_profit_from_momentum_without_lookahead(spark):
    settings = BacktestSettings(None, None, money=MoneySettings(slippage=0))
    closes = trending_closes(1096, seed=1, persistence=0.6)

    def fit_models(bars):
        indicators = backtest.indicators_in_range(bars, BIAS_LENGTHS, settings)
        return direction.fit_yearly_models(
            materialize(direction.build_direction_examples(indicators))
        )

    bars = make_bars_df(spark, closes)
    models = fit_models(bars)
    assert sorted(models) == [2025, 2026]
    curves = backtest.equity_curves(
        bars, settings, direction.build_model_strategy(models)
    )
    assert curves.where("year(trade_date) = 2024 AND signal IS NOT NULL").count() == 0
    assert backtest.report(curves).first().compounded_equity > 1.3

    reversed_2026_models = fit_models(
        make_bars_df(spark, closes[:731] + closes[:730:-1])
    )
    assert reversed_2026_models[2026].coefficients.tolist() == approx(
        models[2026].coefficients.tolist()
    )


def test_learned_backtest_trades_only_after_one_year_of_history(spark, tmp_path):
    closes = [10 * close for close in trending_closes(1096, seed=1, persistence=0.6)]
    rows = [
        *make_bar_rows(closes, "long lived"),
        *make_bar_rows(closes[:300], "gone in a year"),
    ]
    shifted_rows = [
        bar | {"trade_date": bar["trade_date"] - timedelta(days=1461)} for bar in rows
    ]
    reports = queries.learned_signal_backtest(
        spark, write_dataset(tmp_path, daily_bars=shifted_rows)
    )
    short_lived, long_lived = sorted(reports.collect())
    assert (short_lived.bars, short_lived.trades, short_lived.compounded_equity) == (
        300,
        0,
        1,
    )
    assert (
        long_lived.bars == 1096
        and long_lived.trades > 20
        and long_lived.compounded_equity > 1
    )


def test_regime_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_PASSES", 1)
    schema = dict.fromkeys(regimes.FEATURES, "double")
    monthly_df = make_df(
        spark, [dict.fromkeys(schema, 1.5**n) for n in range(30)], schema
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        regimes.assign_regimes(monthly_df)


def test_regimes_converge_with_inertia_no_worse_than_median_split(spark, data_dir):
    monthly_df = queries.market_regime_clusters(spark, data_dir)
    assert_same_rows(
        monthly_df.drop("regime"), run_sql(models_sql.MONTHLY_FEATURES, data_dir)
    )
    actual = monthly_df.toPandas()
    features = actual[list(regimes.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(actual["regime"]).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids["volatility"].is_monotonic_increasing
    assert (nearest == actual["regime"]).mean() >= 0.98
    assert compute_inertia(actual["regime"]) <= compute_inertia(
        (features > features.median()) @ [1, 2]
    )


@pytest.mark.parametrize(
    ("values", "count"),
    [([], 0), ([0.1] * 9, 1), ([0.1, 0.3] * 7, 2), ([0.1] * 9 + [1, 2, 3], 4)],
)
def test_regime_count_is_limited_by_distinct_points(spark, values, count):
    schema = dict.fromkeys(regimes.FEATURES, "double")
    monthly_df = make_df(
        spark, [dict.fromkeys(schema, value) for value in values], schema
    )
    assert {row.regime for row in regimes.assign_regimes(monthly_df).collect()} == set(
        range(count)
    )


def test_training_jobs_publish_centroids_and_evaluation_metrics(spark, odd, tmp_path):
    training.train_regime_model(odd.bars(), str(tmp_path))
    assert VersionedTable(spark, f"{tmp_path}/centres").read().count() == 4
    predictions = training.train_direction_model(odd.bars(), str(tmp_path))
    evaluation = VersionedTable(spark, f"{tmp_path}/evaluation").read().first()
    assert evaluation.test_rows == predictions.count()
    assert (evaluation.test_loss, evaluation.constant_guess_loss) == approx(
        (0.69, 0.69), abs=0.03
    )


def assert_risks_are_equal(weights: pd.DataFrame, returns: pd.DataFrame) -> None:
    assert sorted(weights["symbol"]) == sorted(
        set(returns.query("change != 0")["symbol"])
    )
    for _, group in weights.groupby("exchange"):
        pivoted = returns.pivot(index="trade_date", columns="symbol", values="change")
        scaled = (
            (pivoted / np.sqrt(pivoted.count()))[group["symbol"]].fillna(0).to_numpy()
        )
        moments = scaled.T @ scaled
        weight = group["weight"].to_numpy()
        risk_contributions = weight * (
            (0.9 * moments + 0.1 * np.diag(np.diag(moments))) @ weight
        )
        assert weight.min() > 0 and weight.sum() == approx(1)
        assert risk_contributions / risk_contributions.mean() == approx(1, abs=1e-8)


def test_contracts_have_equal_risk_contributions(spark, data_dir):
    weights = queries.equal_risk_weights(spark, data_dir).toPandas()
    assert_risks_are_equal(
        weights, run_sql(models_sql.DAILY_RETURNS, data_dir).to_pandas()
    )


def test_risk_parity_holds_for_many_negatively_correlated_contracts(spark):
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(150, 2)) @ rng.normal(0, 0.01, (2, 40))
    closes = 100 * np.cumprod(1 + returns + rng.normal(0, 0.001, returns.shape), axis=1)
    pdf = pd.DataFrame(
        bar for i, prices in enumerate(closes) for bar in make_bar_rows(prices, f"S{i}")
    )
    vectors = correlation.build_return_vectors(
        make_df(spark, pdf.to_dict("records"), schemas.BARS)
    )
    daily_returns = pdf.assign(
        change=pdf.groupby("symbol")["close"].pct_change()
    ).dropna()
    assert_risks_are_equal(
        risk_parity.compute_risk_parity_weights(vectors).toPandas(), daily_returns
    )


def test_block_solver_shares_iterations_across_exchanges(spark, monkeypatch):
    pass_counts = []

    def write_pass_spy(df, path):
        pass_counts[-1] += 1
        return write_pass(df, path)

    monkeypatch.setattr(risk_parity, "write_pass", write_pass_spy)
    for num_exchanges in (1, 9):
        pdf = pd.DataFrame(
            bar
            for n in range(3 * num_exchanges)
            for bar in make_bar_rows(
                trending_closes(30, n % 3, 0), f"S{n}", exchange=f"E{n // 3}"
            )
        )
        vectors = correlation.build_return_vectors(
            make_df(spark, pdf.to_dict("records"), schemas.BARS)
        )
        daily_returns = pdf.assign(
            change=pdf.groupby("symbol")["close"].pct_change()
        ).dropna()
        pass_counts.append(0)
        assert_risks_are_equal(
            risk_parity.compute_risk_parity_weights(vectors, 1).toPandas(),
            daily_returns,
        )
    assert pass_counts[1] <= pass_counts[0] + 1


def plain_score(closes: list[float]) -> float:
    score, position, prev_deviation = 0.0, 0, 0
    for i in range(59, len(closes)):
        score += position * math.log(closes[i] / closes[i - 1])
        average = math.fsum(closes[i - 59 : i + 1]) / 60
        deviation = (
            0 if abs(closes[i] - average) <= 1e-9 * average else closes[i] - average
        )
        position = (
            1
            if prev_deviation < 0 <= deviation
            else -1 if deviation <= 0 < prev_deviation else position
        )
        prev_deviation = deviation
    return score


@pytest.mark.parametrize("size", [61, 119, 120, 250])
def test_vectorized_crossover_scores_match_reference_loop(size):
    log_returns = np.random.default_rng(size).normal(0, 0.01, (20, size))
    log_returns[:5, 20:100], log_returns[5:10, 10], log_returns[5:10, 30] = 0, 40, -40
    closes = 100 * np.exp(np.cumsum(np.pad(log_returns, ((0, 0), (1, 0))), axis=1))
    assert significance.compute_crossover_scores(log_returns) == approx(
        list(map(plain_score, closes.tolist()))
    )


def test_permutation_test_detects_only_real_trends(spark, tmp_path):
    histories = {
        "waves": [100 + 30 * math.sin(step / 70) for step in range(900)],
        "frozen": [100.0] * 80,
        **{f"walk {seed}": trending_closes(130, seed, 0) for seed in range(3)},
    }
    rows = [
        bar
        for symbol, closes in histories.items()
        for bar in make_bar_rows([0, None, *closes], symbol)
    ]
    data_dir = write_dataset(
        tmp_path, daily_bars=rows + make_bar_rows([100.0] * 61, "too short")
    )
    actual = (
        queries.crossover_significance_test(spark, data_dir)
        .toPandas()
        .set_index("symbol")
    )
    assert actual["score"].to_dict() == approx(
        {k: plain_score(v) for k, v in histories.items()}
    )
    assert (actual["p_value"]["waves"], actual["p_value"]["frozen"]) == (0.001, 1)

    log_returns = np.diff(np.log(histories["walk 0"]))
    rng = np.random.default_rng(0)
    permutations = (
        np.exp(np.cumsum([0, *rng.permutation(log_returns)])).tolist()
        for _ in range(2_000)
    )
    expected_p_value = np.mean(
        [
            plain_score(closes) >= actual["score"]["walk 0"] - 1e-9
            for closes in permutations
        ]
    )
    assert actual["p_value"]["walk 0"] == approx(expected_p_value, abs=0.06)
    ranked = actual.sort_values("p_value")
    scaled_p_values = (ranked["p_value"] * 5 / np.arange(1, 6)).tolist()
    assert ranked["q_value"].tolist() == approx(
        [min(scaled_p_values[i:]) for i in range(5)]
    )


def test_tiling_changes_neither_correlations_nor_groups(odd, odd_dir):
    vectors = correlation.build_return_vectors(odd.bars())
    pairs = correlation.compute_correlations(vectors, block_symbols=2)
    assert_same_rows(pairs, run_sql(models_sql.RETURN_CORRELATIONS, odd_dir))
    groups = correlation.find_correlated_groups(vectors, block_symbols=2)
    assert groups.where("group_size > 1").count() > 0
    assert_same_rows(groups, run_sql(models_sql.CORRELATED_GROUPS, odd_dir))


def test_correlation_is_null_for_constant_returns(spark):
    constant_return_rows = make_bar_rows([1.1 * 3.0**step for step in range(70)], "A")
    bars = make_df(
        spark,
        constant_return_rows + make_bar_rows(trending_closes(70, 2, 0), "B"),
        schemas.BARS,
    )
    pair = correlation.compute_correlations(
        correlation.build_return_vectors(bars)
    ).first()
    assert tuple(pair) == ("EX", "A", "B", 69, None)
