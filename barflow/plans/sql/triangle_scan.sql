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
fr AS (
    SELECT *, count(*) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS fn,
           min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS fmin,
           max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS fmax
    FROM nb
),
coded AS (
    SELECT *, CAST(CASE WHEN fn < 5 THEN 0
                ELSE (CASE WHEN low = fmin THEN 1 ELSE 0 END) + (CASE WHEN high = fmax THEN 2 ELSE 0 END) END AS INTEGER) AS code
    FROM fr
),
tw AS (
    SELECT symbol, ts, seq,
        regr_count(low, seq) FILTER (WHERE code = 1) OVER w AS nl, regr_sxx(low, seq) FILTER (WHERE code = 1) OVER w AS lxx,
        regr_syy(low, seq) FILTER (WHERE code = 1) OVER w AS lyy, regr_sxy(low, seq) FILTER (WHERE code = 1) OVER w AS lxy,
        regr_count(high, seq) FILTER (WHERE code = 2) OVER w AS nh, regr_sxx(high, seq) FILTER (WHERE code = 2) OVER w AS hxx,
        regr_syy(high, seq) FILTER (WHERE code = 2) OVER w AS hyy, regr_sxy(high, seq) FILTER (WHERE code = 2) OVER w AS hxy
    FROM coded
    WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
tr AS (
    SELECT symbol, ts, seq, nl, nh, lxy / lxx AS sl, hxy / hxx AS sh,
           CASE WHEN nl < 2 THEN NULL ELSE least(greatest(coalesce(CASE WHEN lxx * lyy > 0 THEN lxy / sqrt(lxx * lyy) END, 0.0), -1.0), 1.0) END AS rl, CASE WHEN nh < 2 THEN NULL ELSE least(greatest(coalesce(CASE WHEN hxx * hyy > 0 THEN hxy / sqrt(hxx * hyy) END, 0.0), -1.0), 1.0) END AS rh
    FROM tw WHERE nl >= 2 AND nh >= 2
),
hits AS (
    SELECT * FROM tr WHERE seq >= 20 AND (nl >= 3 OR nh >= 3) AND abs(rl) >= 0.9 AND abs(rh) >= 0.9
      AND sl >= 1e-4 AND sh <= -1e-4
)
SELECT symbol, ts, sl, sh, rl, rh FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS r FROM hits
) WHERE r = 1
