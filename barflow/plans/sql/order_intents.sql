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
    SELECT *, lag(open, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS o1, lag(high, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS h1, lag(low, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS l1, lag(close, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS c1,
           max(high) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest_high,
           min(low) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest_low
    FROM bars
),
d AS (
    SELECT *, c1 * 0.9955 AS b,
        CASE
            WHEN abs(c1 - o1) > 0.02 * h1 AND abs(c1 - o1) > 0.8 * (h1 - l1) AND c1 > o1 AND open < c1 THEN 'down'
            WHEN abs(c1 - o1) > 0.02 * h1 AND abs(c1 - o1) > 0.8 * (h1 - l1) AND c1 < o1 AND open > c1 THEN 'up'
        END AS direction
    FROM l
),
plans AS (
    SELECT symbol, ts, direction, open AS price,
           round_even(CASE WHEN direction = 'down' THEN b ELSE c1 * 1.0045 END * 100, 0) / 100 AS entry,
           round_even(CASE WHEN direction = 'down' THEN b * 0.99 ELSE b * 1.01 END * 100, 0) / 100 AS target,
           round_even(CASE WHEN direction = 'down' THEN b * 1.01 ELSE b * 0.99 END * 100, 0) / 100 AS stop,
           rest_high, rest_low
    FROM d WHERE direction IS NOT NULL
)
SELECT p.symbol, p.ts, CASE WHEN p.direction = 'down' THEN 'SELL' ELSE 'BUY' END AS side, i.trading_symbol,
       'NSE' AS exchange, 'LIMIT' AS order_type, p.entry AS price, p.stop, p.target, 'DAY' AS validity,
       CAST(1 AS INTEGER) AS quantity
FROM plans p JOIN instruments i ON p.symbol = i.symbol
