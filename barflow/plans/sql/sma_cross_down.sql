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
m AS (
    SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) = 9
             THEN avg(close) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) END AS f,
        CASE WHEN count(*) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN 17 PRECEDING AND CURRENT ROW) = 18
             THEN avg(close) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN 17 PRECEDING AND CURRENT ROW) END AS s,
        lag(open, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS o1, lag(high, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS h1, lag(low, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS l1, lag(close, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS c1
    FROM bars
),
x AS (SELECT *, lag(f, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS pf, lag(s, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS ps FROM m)
SELECT symbol, ts, open AS price FROM x
WHERE f < s AND pf > ps AND close < open AND abs(c1 - o1) > 0.9 * (h1 - l1)
