"""Pair each query with the reference SQL that defines its expected result."""

from barlytics.queries import (
    accounts,
    accounts_sql,
    backtests,
    backtests_sql,
    books,
    books_sql,
    feed,
    feed_sql,
    models,
    models_sql,
    shared_sql,
    signals,
    signals_sql,
    steps,
    steps_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    ticks,
    ticks_sql,
)

JOB_SQL_CASES = [
    (store.refresh_bar_store, store_sql.REFRESHED_STORE),
    (store.stage_feed_batch, store_sql.STAGED_BATCH),
    (store.replay_refreshes_with_restart, store_sql.REPLAYED_STORE),
    (store.compact_and_expire_store, store_sql.RETAINED_STORE_VERSIONS),
    (store.initial_store_load, store_sql.INITIAL_STORE),
    (store.publish_bar_store, store_sql.STORE_MANIFEST),
    (store.snapshot_and_restore_store, store_sql.ROLLBACK_STATES),
    (store.scan_bar_store, store_sql.REQUESTED_BARS),
    (store.merge_imported_bars, store_sql.BACKFILLED_STORE),
    (store.new_listings, store_sql.NEW_LISTINGS),
    (store.latest_bars, store_sql.LATEST_BARS),
    (store.refresh_change_log, store_sql.CHANGE_LOG),
    (store.store_quality_audit, store_sql.QUALITY_AUDIT),
    (store.missing_bar_gaps, store_sql.BAR_GAPS),
    (store.resample_weekly_monthly, store_sql.WEEKLY_AND_MONTHLY_BARS),
    (store.incremental_store_refresh, store_sql.REFRESHED_STORE),
    (store.roll_adjusted_bars, store_sql.ROLL_ADJUSTED_BARS),
    (store.repair_bar_store, store_sql.REPAIRED_STORE),
    (store.restore_preview, store_sql.RESTORE_DIFFERENCES),
    (store.csv_export_and_import, shared_sql.STORED_BARS),
    (store.turnover_rollup, store_sql.TURNOVER_ROLLUP),
    (feed.load_contract_catalog, feed_sql.CONTRACT_CATALOG),
    (feed.list_catalog_products, feed_sql.CATALOG_PRODUCTS),
    (feed.list_feed_symbols, feed_sql.FEED_SYMBOLS),
    (feed.localize_and_enrich_feed, feed_sql.LOCALIZED_ENRICHED_FEED),
    (feed.validate_feed_bars, feed_sql.QUARANTINED_FEED_ROWS),
    (feed.feed_revision_history, feed_sql.REVISION_HISTORY),
    (feed.parse_and_sort_imported_bars, feed_sql.SORTED_IMPORT_LINES),
    (ticks.resample_ticks_daily, ticks_sql.DAILY_TICK_BARS),
    (ticks.resample_ticks_intraday, ticks_sql.INTRADAY_BARS),
    (ticks.reconcile_ticks_with_bars, ticks_sql.TICK_BAR_RECONCILIATION),
    (ticks.approx_busiest_symbols, ticks_sql.BUSIEST_SYMBOLS),
    (ticks.resample_ticks_trading_day, ticks_sql.TRADING_DAY_BARS),
    (ticks.resample_ticks_by_volume, ticks_sql.VOLUME_BARS),
    (ticks.resample_ticks_by_turnover, ticks_sql.TURNOVER_BARS),
    (ticks.resample_ticks_by_range, ticks_sql.RANGE_BARS),
    (signals.indicator_table, signals_sql.INDICATORS),
    (signals.incremental_indicator_update, signals_sql.UPDATED_INDICATORS),
    (signals.crossover_positions, signals_sql.CROSSOVER_POSITIONS),
    (signals.point_in_time_signals, signals_sql.SIGNAL_HISTORY),
    (signals.positions_from_signals, signals_sql.SUPPLIED_POSITIONS),
    (signals.exponential_average_signals, signals_sql.EXPONENTIAL_AVERAGE_SIGNALS),
    (signals.signal_forward_returns, signals_sql.FORWARD_RETURNS),
    (signals.bias_quintile_returns, signals_sql.BIAS_QUINTILE_RETURNS),
    (signals.latest_signal_screen, signals_sql.SIGNAL_SCREEN),
    (signals.market_breadth, signals_sql.MARKET_BREADTH),
    (backtests.backtest_report, backtests_sql.BACKTEST_REPORT),
    (backtests.instant_mode_backtest, backtests_sql.INSTANT_REPORT),
    (backtests.backtest_equity_curves, backtests_sql.EQUITY_CURVES),
    (backtests.dual_average_backtest, backtests_sql.DUAL_AVERAGE_REPORT),
    (backtests.bias_reversion_backtest, backtests_sql.BIAS_REVERSION_REPORT),
    (backtests.intraday_crossover_backtest, backtests_sql.INTRADAY_REPORT),
    (backtests.backtest_supplied_signals, backtests_sql.SUPPLIED_SIGNAL_REPORTS),
    (backtests.nightly_refresh_and_backtest, backtests_sql.NIGHTLY_REPORT),
    (backtests.validate_run_configs, backtests_sql.REQUEST_VALIDATION_RESULTS),
    (backtests.backtest_configured_runs, backtests_sql.REQUEST_REPORTS),
    (backtests.backtest_parameter_sweep, backtests_sql.SWEEP_REPORTS),
    (backtests.best_parameters_per_symbol, backtests_sql.BEST_PARAMETERS),
    (backtests.sweep_leaderboard, backtests_sql.LEADERBOARD),
    (backtests.walk_forward_selection, backtests_sql.WALK_FORWARD),
    (backtests.sweep_overfit_rate, backtests_sql.OVERFIT_RATES),
    (backtests.portfolio_equity_curve, backtests_sql.PORTFOLIO_CURVE),
    (backtests.strategy_vs_buy_and_hold, backtests_sql.STRATEGY_VS_BUY_AND_HOLD),
    (books.book_ledger, books_sql.BOOK_LEDGER),
    (books.book_equity_curves, books_sql.BOOK_CURVES),
    (books.score_supplied_positions, books_sql.BOOK_REPORTS),
    (books.trade_blotter, books_sql.TRADE_BLOTTER),
    (books.trade_statistics, books_sql.TRADE_STATISTICS),
    (books.daily_margin_exposure, books_sql.MARGIN_EXPOSURE),
    (books.trade_cost_attribution, books_sql.COST_ATTRIBUTION),
    (books.portfolio_value_at_risk, books_sql.VALUE_AT_RISK),
    (books.fill_orders_from_ticks, books_sql.ORDER_FILLS),
    (accounts.equity_report, accounts_sql.EQUITY_REPORT),
    (accounts.equity_report_formatted, accounts_sql.FORMATTED_EQUITY_REPORT),
    (accounts.drawdown_series, accounts_sql.DRAWDOWN_SERIES),
    (accounts.drawdown_stats, accounts_sql.DRAWDOWN_STATS),
    (accounts.drawdown_episodes, accounts_sql.DRAWDOWN_EPISODES),
    (accounts.monthly_returns, accounts_sql.MONTHLY_RETURNS),
    (accounts.rolling_risk, accounts_sql.ROLLING_RISK),
    (accounts.custom_metric_report, accounts_sql.SHORTFALLS_AND_SLOPES),
    (models.return_correlations, models_sql.RETURN_CORRELATIONS),
    (models.correlated_contract_groups, models_sql.CORRELATED_GROUPS),
    (streams.stream_feed_upsert, streams_sql.STREAMED_STORE),
    (streams.stream_and_batch_store, streams_sql.SHARED_STORE),
    (streams.stream_crossover_signals, streams_sql.STREAMED_SIGNALS),
    (streams.stream_minute_bars, streams_sql.MINUTE_BARS),
    (streams.stream_trading_sessions, streams_sql.TRADING_SESSIONS),
    (streams.stream_tick_feed_health, streams_sql.TICK_FEED_HEALTH),
    (streams.stream_live_bias, streams_sql.LIVE_BIAS),
    (streams.stream_liquidation_alerts, streams_sql.LIQUIDATION_ALERTS),
    (streams.stream_drawdown_monitor, streams_sql.DRAWDOWN_STATUS),
    (streams.stream_trailing_stops, streams_sql.TRAILING_STOPS),
    (streams.stream_tick_archive, streams_sql.VALIDATED_TICKS),
    (streams.stream_range_breaches, streams_sql.RANGE_BREACHES),
    (streams.stream_final_bars, streams_sql.FINAL_BARS),
]

STEP_SQL_CASES = [
    (steps.scan_bars, shared_sql.STORED_BARS),
    (steps.scan_raw_bars, feed_sql.FEED_ROWS),
    (steps.load_catalog, feed_sql.CATALOG_NAMES),
    (steps.write_bars, shared_sql.STORED_BARS),
    (steps.snapshot_bars, shared_sql.STORED_BARS),
    (steps.localize_bar_time, steps_sql.BAR_TIMES),
    (steps.derive_trade_date, steps_sql.FEED_TRADE_DATES),
    (steps.coerce_trade_date, steps_sql.IMPORT_DATES),
    (steps.drop_incomplete_bars, steps_sql.COMPLETE_FEED_ROWS),
    (steps.drop_zero_volume, steps_sql.TRADED_FEED_ROWS),
    (steps.to_canonical_bars, steps_sql.FEED_AS_BARS),
    (steps.filter_date_range, steps_sql.BARS_IN_RANGE),
    (steps.enrich_with_catalog, steps_sql.FEED_NAMES),
    (steps.filter_to_catalog, steps_sql.KNOWN_FEED_ROWS),
    (steps.list_symbols, feed_sql.FEED_SYMBOL_STATS),
    (steps.list_products, steps_sql.PRODUCT_NAMES),
    (steps.union_bars, steps_sql.STORED_AND_STAGED_BARS),
    (steps.dedup_keep_last, steps_sql.LATEST_FEED_ROWS),
    (steps.sort_bars, steps_sql.NUMBERED_BARS),
    (steps.upsert_bars, steps_sql.STORE_WITH_FULL_FEED),
    (steps.pct_change, steps_sql.CLOSE_CHANGES),
    (steps.moving_averages, steps_sql.MOVING_AVERAGES),
    (steps.bias, steps_sql.BIASES),
    (steps.ma_cross_signal, steps_sql.CROSS_SIGNALS),
    (steps.hold_signal, steps_sql.FORWARD_FILLED_SIGNALS),
    (steps.position_next, steps_sql.NEXT_BAR_POSITIONS),
    (steps.position_instant, steps_sql.INSTANT_POSITIONS),
    (steps.mark_trade_bounds, steps_sql.TRADE_BOUNDS),
    (steps.assign_trades, steps_sql.TRADE_STARTS),
    (steps.fill_prices, steps_sql.QUOTES),
    (steps.apply_slippage, steps_sql.FILLS),
    (steps.size_positions, steps_sql.LOTS),
    (steps.trade_fees, steps_sql.FEES),
    (steps.carry_trade_state, steps_sql.TRADE_STATE),
    (steps.mark_to_market, steps_sql.MARKED_VALUES),
    (steps.adverse_excursion, steps_sql.WORST_CASE_VALUES),
    (steps.margin_ratio, steps_sql.MARGIN_RATIOS),
    (steps.flag_liquidation, steps_sql.BREACHES),
    (steps.apply_liquidation, steps_sql.LIQUIDATIONS),
    (steps.equity_returns, steps_sql.BOOK_RETURNS),
    (steps.equity_curve, steps_sql.BOOK_EQUITY),
    (steps.resample_bars, ticks_sql.ONE_DAY_BARS),
    (steps.final_equity, steps_sql.FINAL_EQUITY),
    (steps.annual_return, steps_sql.ANNUAL_RETURN),
    (steps.drawdown, steps_sql.BOOK_DRAWDOWNS),
    (steps.max_drawdown, steps_sql.MAX_DRAWDOWN),
    (steps.drawdown_start, steps_sql.DRAWDOWN_START),
    (steps.return_drawdown_ratio, steps_sql.RETURN_DRAWDOWN_RATIO),
    (steps.strategy_report, steps_sql.FORMATTED_BACKTEST_REPORT),
    (steps.refresh_bars, store_sql.REFRESHED_STORE),
    (steps.evaluate_strategies, steps_sql.DEFAULT_BASIS_SWEEP),
]
