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
lv AS (
    SELECT symbol, session,
           min(least(open, close)) FILTER (WHERE hour(ts) * 60 + minute(ts) < 575) AS or_low,
           max(greatest(open, close)) FILTER (WHERE hour(ts) * 60 + minute(ts) < 575) AS or_high,
           max(high) FILTER (WHERE hour(ts) < 11 AND minute(ts) < 35) AS ph,
           min(low) FILTER (WHERE hour(ts) < 11 AND minute(ts) < 35) AS pl,
           max(close) FILTER (WHERE hour(ts) < 11 AND minute(ts) < 35) AS pc,
           count(*) FILTER (WHERE hour(ts) * 60 + minute(ts) < 575) AS early
    FROM bars GROUP BY symbol, session
),
levels AS (
    SELECT symbol, session, or_low, or_high, (pc + ph + pl) / 3 AS pp,
           2 * (pc + ph + pl) / 3 - pl AS r1, 2 * (pc + ph + pl) / 3 - ph AS s1
    FROM lv WHERE early > 0
),
w AS (
    SELECT b.*, l.or_high AS hi, l.or_low AS lo FROM bars b JOIN levels l USING (symbol, session)
    WHERE hour(b.ts) * 60 + minute(b.ts) BETWEEN 660 AND 899
),
g AS (
    SELECT *, lag(open, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS o1, lag(high, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS h1, lag(low, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS l1,
           lag(close, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS c1, lag(volume, 1) OVER (PARTITION BY symbol, session ORDER BY ts) AS v1, lag(volume, 2) OVER (PARTITION BY symbol, session ORDER BY ts) AS v2
    FROM w
),
s AS (
    SELECT symbol, session, ts, close AS price,
        CASE
            WHEN abs(c1 - o1) > 0.8 * (h1 - l1) AND volume > v1 AND v1 > 1.5 * v2
                 AND o1 < hi AND hi < c1 AND open > c1 AND close > open THEN 'up'
            WHEN abs(c1 - o1) > 0.8 * (h1 - l1) AND volume > v1 AND v1 > 1.5 * v2
                 AND o1 >= lo AND lo > c1 AND open < c1 AND close < open THEN 'down'
        END AS direction
    FROM g
),
sig AS (
    SELECT symbol, session, ts, direction, price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, session ORDER BY ts) AS r FROM s WHERE direction IS NOT NULL
    ) WHERE r = 1
),
day AS (SELECT symbol, session, max(close) AS day_high, min(open) AS day_low FROM bars GROUP BY symbol, session)
SELECT symbol, session, direction, price, day_high, day_low,
       CASE WHEN direction = 'up' THEN (day_high - price) / day_high * 100
            WHEN direction = 'down' THEN (price - day_low) / price * 100 END AS follow_pct
FROM sig JOIN day USING (symbol, session)
