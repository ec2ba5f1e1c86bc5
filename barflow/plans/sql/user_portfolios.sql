SELECT user_id, rank, portfolio_id, name, balance FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY portfolio_id) AS INTEGER) AS rank FROM portfolios
) WHERE rank <= 2
