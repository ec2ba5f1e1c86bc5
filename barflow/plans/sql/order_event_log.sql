SELECT msg_id, received_at, payload, json_extract_string(try_cast(payload AS JSON), '$.order_no') AS order_no,
       json_extract_string(try_cast(payload AS JSON), '$.status') AS status
FROM (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY msg_id) AS d FROM quote_messages WHERE topic = 'order')
WHERE d = 1
