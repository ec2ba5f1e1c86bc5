SELECT a.allocation_id, a.portfolio_id, p.user_id, a.strategy_id, s.name AS strategy_name, a.allocation, a.is_active
FROM allocations a JOIN portfolios p USING (portfolio_id) JOIN strategies s USING (strategy_id)
