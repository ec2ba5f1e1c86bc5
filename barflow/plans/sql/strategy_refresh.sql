WITH sound AS (
    SELECT * FROM backtests
    WHERE end_date >= start_date AND initial_capital > 0 AND winning_trades BETWEEN 0 AND total_trades
),
results AS (
    SELECT strategy_id, count(*) AS n,
           avg((CAST(final_capital AS DOUBLE) / CAST(initial_capital AS DOUBLE) - 1) * 100) AS gain,
           CASE WHEN sum(total_trades) = 0 THEN 0 ELSE sum(winning_trades) * 100.0 / sum(total_trades) END AS rate
    FROM sound GROUP BY strategy_id
)
SELECT s.strategy_id, coalesce(r.n, 0) AS backtests,
       CASE WHEN r.n IS NULL THEN s.performance ELSE r.gain END AS performance,
       CASE WHEN r.n IS NULL THEN s.success_rate ELSE r.rate END AS success_rate
FROM strategies s LEFT JOIN results r ON r.strategy_id = s.strategy_id
