WITH act AS (SELECT portfolio_id, count(*) FILTER (WHERE is_active) AS n FROM allocations GROUP BY portfolio_id)
SELECT p.user_id, count(*) AS portfolios, CAST(coalesce(sum(p.balance), 0) AS DECIMAL(25,2)) AS total_balance,
       avg(p.total_return) AS mean_return, coalesce(sum(a.n), 0) AS active_allocations
FROM portfolios p LEFT JOIN act a USING (portfolio_id) GROUP BY p.user_id
