WITH r AS (
  SELECT response_id, endpoint, status, body,
         CASE WHEN status IS NULL OR status <> 200 THEN 'status'
              WHEN body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'malformed' END AS early
  FROM api_responses
), s AS (
  SELECT *,
         CASE WHEN early IS NOT NULL THEN NULL
              WHEN endpoint = 'vacancies' AND json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items')
              WHEN endpoint = 'areas' AND json_type(body) = 'ARRAY' THEN json_array_length(body)
              WHEN endpoint = 'dictionaries' AND json_type(body, '$.currency') = 'ARRAY' THEN json_array_length(body, '$.currency')
              WHEN starts_with(endpoint, 'employers/') AND json_type(body, '$.id') = 'VARCHAR' THEN 1 END AS items
  FROM r
)
SELECT response_id, endpoint, status,
       early IS NULL AND items IS NOT NULL AS ok,
       coalesce(early, CASE WHEN items IS NULL THEN 'shape' END) AS reason,
       items::INTEGER AS n_items
FROM s
