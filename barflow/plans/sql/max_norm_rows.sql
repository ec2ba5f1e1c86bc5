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
bw0 AS (
    SELECT symbol, ts, sseq, srows,
           list(close - open) OVER (PARTITION BY symbol, session ORDER BY ts ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS w
    FROM nb
),
bw1 AS (
    SELECT *, CASE WHEN w[45] > 1.0 THEN w[45] WHEN w[44] > 1.0 THEN w[44] WHEN w[43] > 1.0 THEN w[43] END AS anchor
    FROM bw0 WHERE sseq >= 45 AND sseq < srows - 30 AND len(w) = 45
),
bw AS (SELECT symbol, ts, anchor, list_transform(w, lambda x: x / anchor) AS features FROM bw1 WHERE anchor IS NOT NULL),
m AS (SELECT *, list_max(list_transform(features, lambda x: abs(x))) AS mx FROM bw)
SELECT symbol, ts, list_transform(features, lambda x: CASE WHEN mx = 0 THEN 0.0 ELSE round_even(x / mx * 10, 0) / 10 END) AS scaled
FROM m
