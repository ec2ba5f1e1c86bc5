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
cf AS (
    SELECT symbol,
        regr_count(low, seq) FILTER (WHERE code = 1) AS nl, regr_sxx(low, seq) FILTER (WHERE code = 1) AS lxx,
        regr_syy(low, seq) FILTER (WHERE code = 1) AS lyy, regr_sxy(low, seq) FILTER (WHERE code = 1) AS lxy,
        regr_avgx(low, seq) FILTER (WHERE code = 1) AS lmx, regr_avgy(low, seq) FILTER (WHERE code = 1) AS lmy,
        regr_count(high, seq) FILTER (WHERE code = 2) AS nh, regr_sxx(high, seq) FILTER (WHERE code = 2) AS hxx,
        regr_syy(high, seq) FILTER (WHERE code = 2) AS hyy, regr_sxy(high, seq) FILTER (WHERE code = 2) AS hxy,
        regr_avgx(high, seq) FILTER (WHERE code = 2) AS hmx, regr_avgy(high, seq) FILTER (WHERE code = 2) AS hmy,
        max(volume) AS max_vol
    FROM coded GROUP BY symbol
),
cr AS (SELECT *, CASE WHEN nl < 2 THEN NULL ELSE least(greatest(coalesce(CASE WHEN lxx * lyy > 0 THEN lxy / sqrt(lxx * lyy) END, 0.0), -1.0), 1.0) END AS rl, CASE WHEN nh < 2 THEN NULL ELSE least(greatest(coalesce(CASE WHEN hxx * hyy > 0 THEN hxy / sqrt(hxx * hyy) END, 0.0), -1.0), 1.0) END AS rh FROM cf WHERE nl >= 2 AND nh >= 2),
channels AS (
    SELECT symbol, lxy / lxx AS sl, lmy - lxy / lxx * lmx AS il, rl, CASE WHEN nl < 2 THEN NULL WHEN nl = 2 THEN (CASE WHEN least(abs(rl), 1.0) = 0 THEN 1.0 ELSE 0.0 END) WHEN least(abs(rl), 1.0) = 0 THEN 1.0 WHEN least(abs(rl), 1.0) >= 1.0 THEN 0.0 ELSE greatest(0.0, least(1.0, 1.0 - CASE WHEN (nl - 2) % 2 = 0 THEN least(abs(rl), 1.0) * list_sum(list_transform(range(0, (nl - 2) // 2), lambda j: exp(lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4.0)) * pow(greatest(1.0 - least(abs(rl), 1.0) * least(abs(rl), 1.0), 0.0), j))) ELSE (2.0 / pi()) * (asin(least(abs(rl), 1.0)) + CASE WHEN (nl - 2) >= 3 THEN least(abs(rl), 1.0) * sqrt(greatest(1.0 - least(abs(rl), 1.0) * least(abs(rl), 1.0), 0.0)) * list_sum(list_transform(range(0, ((nl - 2) - 3) // 2 + 1), lambda j: exp(j * ln(4.0) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) * pow(greatest(1.0 - least(abs(rl), 1.0) * least(abs(rl), 1.0), 0.0), j))) ELSE 0.0 END) END)) END AS pl, nl,
           hxy / hxx AS sh, hmy - hxy / hxx * hmx AS ih, rh, CASE WHEN nh < 2 THEN NULL WHEN nh = 2 THEN (CASE WHEN least(abs(rh), 1.0) = 0 THEN 1.0 ELSE 0.0 END) WHEN least(abs(rh), 1.0) = 0 THEN 1.0 WHEN least(abs(rh), 1.0) >= 1.0 THEN 0.0 ELSE greatest(0.0, least(1.0, 1.0 - CASE WHEN (nh - 2) % 2 = 0 THEN least(abs(rh), 1.0) * list_sum(list_transform(range(0, (nh - 2) // 2), lambda j: exp(lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4.0)) * pow(greatest(1.0 - least(abs(rh), 1.0) * least(abs(rh), 1.0), 0.0), j))) ELSE (2.0 / pi()) * (asin(least(abs(rh), 1.0)) + CASE WHEN (nh - 2) >= 3 THEN least(abs(rh), 1.0) * sqrt(greatest(1.0 - least(abs(rh), 1.0) * least(abs(rh), 1.0), 0.0)) * list_sum(list_transform(range(0, ((nh - 2) - 3) // 2 + 1), lambda j: exp(j * ln(4.0) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) * pow(greatest(1.0 - least(abs(rh), 1.0) * least(abs(rh), 1.0), 0.0), j))) ELSE 0.0 END) END)) END AS ph, nh, max_vol
    FROM cr
)
SELECT * FROM channels WHERE pl < 5e-5 AND ph < 5e-5
