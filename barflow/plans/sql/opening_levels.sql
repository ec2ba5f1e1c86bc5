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
)
SELECT symbol, session, or_low, or_high, pp, r1, s1 FROM levels
