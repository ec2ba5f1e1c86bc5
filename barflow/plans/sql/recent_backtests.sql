SELECT strategy_id, rank, backtest_id, created_at, final_capital FROM (
    SELECT b.*, CAST(row_number() OVER (PARTITION BY b.strategy_id ORDER BY b.created_at DESC, b.backtest_id DESC) AS INTEGER) AS rank
    FROM backtests b WHERE b.strategy_id IN (SELECT strategy_id FROM strategies)
) WHERE rank <= 5
