WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, strategy_id ORDER BY last_rebalance DESC NULLS LAST, allocation_id DESC) AS r
    FROM allocations
),
held AS (SELECT a.strategy_id, p.user_id, coalesce(p.balance, 0) * a.allocation * 0.01 AS money
         FROM ranked a JOIN portfolios p USING (portfolio_id) WHERE r = 1 AND a.is_active)
SELECT s.strategy_id, s.name, count(h.strategy_id) AS portfolios, count(DISTINCT h.user_id) AS users, coalesce(sum(h.money), 0) AS amount
FROM strategies s LEFT JOIN held h USING (strategy_id) GROUP BY ALL
