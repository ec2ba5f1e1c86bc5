SELECT 'allocations' AS table_name, allocation_id AS row_id, 'dup_pair' AS rule FROM (
    SELECT allocation_id, count(*) OVER (PARTITION BY portfolio_id, strategy_id) AS n FROM allocations) WHERE n > 1
UNION ALL SELECT 'allocations', allocation_id, 'orphan_strategy' FROM allocations WHERE strategy_id NOT IN (SELECT strategy_id FROM strategies)
UNION ALL SELECT 'backtests', backtest_id, 'orphan_strategy' FROM backtests WHERE strategy_id NOT IN (SELECT strategy_id FROM strategies)
UNION ALL SELECT 'allocations', allocation_id, 'orphan_portfolio' FROM allocations WHERE portfolio_id NOT IN (SELECT portfolio_id FROM portfolios)
UNION ALL SELECT 'strategies', strategy_id, 'bad_risk_level' FROM strategies WHERE risk_level NOT IN ('low', 'medium', 'high')
UNION ALL SELECT 'strategies', strategy_id, 'bad_algorithm' FROM strategies
    WHERE algorithm_type NOT IN ('trend_following', 'mean_reversion', 'breakout', 'momentum', 'arbitrage')
UNION ALL SELECT 'strategies', strategy_id, 'bad_timeframe' FROM strategies WHERE timeframe NOT IN ('1m', '5m', '15m', '1h', '1d', '1w')
UNION ALL SELECT 'strategies', strategy_id, 'rate_range' FROM strategies WHERE success_rate < 0 OR success_rate > 100
UNION ALL SELECT 'portfolios', portfolio_id, 'score_range' FROM portfolios WHERE risk_score < 1 OR risk_score > 10
UNION ALL SELECT 'backtests', backtest_id, 'wins_over_trades' FROM backtests WHERE winning_trades > total_trades
UNION ALL SELECT 'backtests', backtest_id, 'dates_reversed' FROM backtests WHERE end_date < start_date
