WITH ok AS (
    SELECT * FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high)) AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close))
      AND high >= greatest(open, close) AND low <= least(open, close)
),
l AS (
    SELECT regexp_replace(symbol, '\.NS$', '') AS symbol, interval_min, bar_ts AS ts, open, high, low, close, volume,
           row_number() OVER (PARTITION BY symbol, interval_min, bar_ts ORDER BY loaded_at DESC) AS rn
    FROM ok
)
SELECT symbol, interval_min, ts, CAST(ts AS DATE) AS session,
       row_number() OVER (PARTITION BY symbol, interval_min ORDER BY ts) - 1 AS seq, open, high, low, close, volume
FROM l WHERE rn = 1
