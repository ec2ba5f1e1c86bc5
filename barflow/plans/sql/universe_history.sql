WITH days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS day FROM price_bars WHERE interval_min = 5 ORDER BY day DESC LIMIT 5),
loads AS (
    SELECT regexp_replace(symbol, '\.NS$', '') AS symbol, bar_ts AS ts, CAST(bar_ts AS DATE) AS session, open, high, low, close, volume,
           row_number() OVER (PARTITION BY regexp_replace(symbol, '\.NS$', ''), bar_ts ORDER BY loaded_at DESC) AS rn
    FROM price_bars WHERE interval_min = 5 AND CAST(bar_ts AS DATE) IN (SELECT day FROM days)
)
SELECT symbol, ts, session, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS seq, open, high, low, close, volume
FROM loads
WHERE rn = 1 AND symbol IN (SELECT symbol FROM instruments)
  AND (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high)) AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close))
