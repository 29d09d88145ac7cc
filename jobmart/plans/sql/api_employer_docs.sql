WITH d AS (
  SELECT response_id, fetched_at, body FROM ({decode_api_responses}) j JOIN api_responses USING (response_id, endpoint, status)
  WHERE j.ok AND starts_with(endpoint, 'employers/')
)
SELECT response_id, fetched_at, json_extract_string(body, '$.id') AS id, json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.site_url') AS site_url, json_extract_string(body, '$.area.id') AS area_id
FROM d
WHERE json_extract_string(body, '$.id') IN (SELECT employer_id FROM employer_dim WHERE employer_id IS NOT NULL)
