SELECT backtest_id, strategy_id,
       CASE WHEN total_trades > 0 THEN winning_trades / total_trades * 100 ELSE 0.0 END AS win_rate
FROM backtests
