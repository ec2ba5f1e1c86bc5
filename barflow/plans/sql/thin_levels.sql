WITH RECURSIVE bars AS (
    SELECT symbol, ts, session, open, high, low, close, volume
    FROM (
        SELECT regexp_replace(symbol, '\.NS$', '') AS symbol, bar_ts AS ts, CAST(bar_ts AS DATE) AS session,
               open, high, low, close, volume,
               row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY loaded_at DESC) AS rn
        FROM price_bars
        WHERE interval_min = 1
          AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
          AND (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high)) AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close))
    ) WHERE rn = 1
),
nb AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS seq,
           row_number() OVER (PARTITION BY symbol, session ORDER BY ts) - 1 AS sseq,
           count(*) OVER (PARTITION BY symbol, session) AS srows
    FROM bars
),
ml AS (
    SELECT *,
        lag(low, 2) OVER (PARTITION BY symbol ORDER BY ts) >= lag(low, 1) OVER (PARTITION BY symbol ORDER BY ts) AND lag(low, 1) OVER (PARTITION BY symbol ORDER BY ts) >= low
            AND low <= lead(low, 1) OVER (PARTITION BY symbol ORDER BY ts) AND lead(low, 1) OVER (PARTITION BY symbol ORDER BY ts) <= lead(low, 2) OVER (PARTITION BY symbol ORDER BY ts) AS sup,
        lag(high, 2) OVER (PARTITION BY symbol ORDER BY ts) <= lag(high, 1) OVER (PARTITION BY symbol ORDER BY ts) AND lag(high, 1) OVER (PARTITION BY symbol ORDER BY ts) <= high
            AND high >= lead(high, 1) OVER (PARTITION BY symbol ORDER BY ts) AND lead(high, 1) OVER (PARTITION BY symbol ORDER BY ts) >= lead(high, 2) OVER (PARTITION BY symbol ORDER BY ts) AS res
    FROM bars
),
mono AS (
    SELECT symbol, ts, 'support' AS kind, low AS price FROM ml WHERE sup
    UNION ALL SELECT symbol, ts, 'resistance', high FROM ml WHERE res
),
entries AS (
    SELECT symbol, price, row_number() OVER (PARTITION BY symbol ORDER BY price) AS i
    FROM (SELECT DISTINCT symbol, kind, price FROM mono)
),
walk AS (
    SELECT symbol, i, price, price AS last_kept, true AS kept FROM entries WHERE i = 1
    UNION ALL
    SELECT e.symbol, e.i, e.price,
           CASE WHEN (e.price - w.last_kept) / w.last_kept >= 0.05 THEN e.price ELSE w.last_kept END,
           (e.price - w.last_kept) / w.last_kept >= 0.05
    FROM walk w JOIN entries e ON e.symbol = w.symbol AND e.i = w.i + 1
)
SELECT symbol, price FROM walk WHERE kept
