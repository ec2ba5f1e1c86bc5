WITH q AS (
    SELECT *, try_cast(payload AS JSON) AS j FROM quote_messages WHERE topic = 'quote'
),
f AS (
    SELECT *, json_extract_string(j, '$.e') AS e, json_extract_string(j, '$.tk') AS tk,
           json_extract_string(j, '$.ft') AS ft, json_extract_string(j, '$.lp') AS lp, json_extract_string(j, '$.pc') AS pc,
           json_extract_string(j, '$.v') AS v, json_extract_string(j, '$.o') AS o, json_extract_string(j, '$.h') AS h,
           json_extract_string(j, '$.l') AS l, json_extract_string(j, '$.c') AS c, json_extract_string(j, '$.ap') AS ap,
           json_extract_string(j, '$.ts') AS tsym
    FROM q WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
ok AS (
    SELECT * FROM f
    WHERE coalesce(length(e), 0) > 0 AND coalesce(length(tk), 0) > 0 AND regexp_full_match(tk, '[0-9]+')
      AND (ft IS NULL OR regexp_full_match(ft, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (lp IS NULL OR regexp_full_match(lp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (pc IS NULL OR regexp_full_match(pc, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (o IS NULL OR regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (h IS NULL OR regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (l IS NULL OR regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (c IS NULL OR regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
      AND (ap IS NULL OR regexp_full_match(ap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
),
first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY msg_id) AS d FROM ok) WHERE d = 1
),
parsed AS (
    SELECT msg_id, received_at, e AS exchange, CAST(tk AS BIGINT) AS token, tsym AS trading_symbol,
           to_timestamp(CAST(ft AS DOUBLE)) AS feed_time, CAST(lp AS DOUBLE) AS last_price, CAST(pc AS DOUBLE) AS pct_change,
           CAST(trunc(CAST(v AS DECIMAL(38,6))) AS BIGINT) AS day_volume, CAST(o AS DOUBLE) AS day_open, CAST(h AS DOUBLE) AS day_high,
           CAST(l AS DOUBLE) AS day_low, CAST(c AS DOUBLE) AS prev_close, CAST(ap AS DOUBLE) AS avg_price
    FROM first
)
SELECT * FROM parsed
