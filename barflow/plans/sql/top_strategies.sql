SELECT CAST(row_number() OVER (ORDER BY performance DESC, strategy_id) AS INTEGER) AS rank, strategy_id, name, performance
FROM strategies WHERE is_active AND performance IS NOT NULL
ORDER BY performance DESC, strategy_id LIMIT 3
