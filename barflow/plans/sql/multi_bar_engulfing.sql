WITH bars AS (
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
l AS (
    SELECT *, abs(close - open) AS body, high - low AS rng,
           lag(open, 1) OVER (PARTITION BY symbol ORDER BY ts) AS o1, lag(open, 2) OVER (PARTITION BY symbol ORDER BY ts) AS o2,
           lag(close, 1) OVER (PARTITION BY symbol ORDER BY ts) AS c1, lag(close, 2) OVER (PARTITION BY symbol ORDER BY ts) AS c2, lag(close, 3) OVER (PARTITION BY symbol ORDER BY ts) AS c3
    FROM nb
),
m AS (
    SELECT symbol, ts, close,
        CASE
            WHEN abs(c1 - o1) > 0.005 * c1 AND abs(c2 - o2) > 0.005 * c1 AND open > c1
                 AND c1 > c2 AND c2 > c3 AND c2 > o2 AND c1 > o1 AND close < open AND close < o2 THEN 'bear'
            WHEN abs(c1 - o1) > 0.005 * c1 AND abs(c2 - o2) > 0.005 * c1 AND open > c1
                 AND c1 < c2 AND c2 < c3 AND c2 < o2 AND c1 < o1 AND close > open AND close > o2
                 AND body >= 0.8 * rng THEN 'bull'
        END AS direction
    FROM l
)
SELECT symbol, ts, direction, close FROM m WHERE direction IS NOT NULL
