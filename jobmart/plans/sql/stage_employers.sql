SELECT fetched_at, fetched_at::DATE AS processed_dt, 'HH' AS source, id AS employer_id,
       md5('HH' || id) AS employer_rk, name AS employer_name, site_url AS employer_url,
       md5('HH' || area.id) AS location_rk
FROM employer_docs
