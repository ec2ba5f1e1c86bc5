SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS missing FROM price_bars
UNION ALL SELECT 'bar_ts', count(*) FILTER (WHERE bar_ts IS NULL) FROM price_bars
UNION ALL SELECT 'interval_min', count(*) FILTER (WHERE interval_min IS NULL) FROM price_bars
UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL OR NOT (isfinite(open) OR isinf(open))) FROM price_bars
UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR NOT (isfinite(high) OR isinf(high))) FROM price_bars
UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR NOT (isfinite(low) OR isinf(low))) FROM price_bars
UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR NOT (isfinite(close) OR isinf(close))) FROM price_bars
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM price_bars
UNION ALL SELECT 'candle_id', count(*) FILTER (WHERE candle_id IS NULL) FROM price_bars
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM price_bars
