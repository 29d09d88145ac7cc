WITH d AS (
  SELECT response_id, fetched_at, body FROM ({decode_api_responses}) j JOIN api_responses USING (response_id, endpoint, status)
  WHERE j.ok AND endpoint = 'dictionaries'
)
SELECT response_id, fetched_at, (i - 1)::INTEGER AS position,
       json_extract_string(body, '$.currency[' || (i - 1) || '].code') AS code,
       json_extract_string(body, '$.currency[' || (i - 1) || '].name') AS name,
       CASE WHEN json_type(body, '$.currency[' || (i - 1) || '].rate') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract(body, '$.currency[' || (i - 1) || '].rate')::DOUBLE END AS rate
FROM d, generate_series(1, json_array_length(body, '$.currency')::BIGINT) g(i)
