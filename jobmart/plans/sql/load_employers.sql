WITH v AS (
  SELECT d.fetched_at, d.id AS employer_id, md5('HH' || d.id) AS employer_rk,
         left(coalesce(d.name, 'None'), 100) AS employer_name,
         left(coalesce(d.site_url, 'None'), 150) AS employer_url,
         md5('HH' || d.area.id) AS location_rk,
         row_number() OVER (PARTITION BY md5('HH' || d.id)
                            ORDER BY d.fetched_at DESC, d.name DESC NULLS LAST, d.site_url DESC NULLS LAST,
                                     d.area.id DESC NULLS LAST) AS rn
  FROM employer_docs d
  WHERE d.id IS NOT NULL AND d.area.id IS NOT NULL
    AND md5('HH' || d.area.id) IN (SELECT location_rk FROM location_dim WHERE location_rk IS NOT NULL)
    AND (d.name IS NULL OR length(rtrim(d.name, ' ')) <= 100)
    AND (d.site_url IS NULL OR length(rtrim(d.site_url, ' ')) <= 150)
), b AS (SELECT * FROM v WHERE rn = 1)
SELECT CASE WHEN b.employer_rk IS NOT NULL THEN b.fetched_at ELSE s.processed_dttm END AS processed_dttm,
       CASE WHEN b.employer_rk IS NOT NULL THEN b.fetched_at::DATE ELSE s.processed_dt END AS processed_dt,
       CASE WHEN s.employer_rk IS NOT NULL THEN s.source ELSE 'HH' END AS source,
       CASE WHEN s.employer_rk IS NOT NULL THEN s.employer_id ELSE b.employer_id END AS employer_id,
       coalesce(s.employer_rk, b.employer_rk) AS employer_rk,
       CASE WHEN b.employer_rk IS NOT NULL THEN b.employer_name ELSE s.employer_name END AS employer_name,
       CASE WHEN b.employer_rk IS NOT NULL THEN b.employer_url ELSE s.employer_url END AS employer_url,
       CASE WHEN b.employer_rk IS NOT NULL THEN b.location_rk ELSE s.location_rk END AS location_rk
FROM employer_dim s FULL OUTER JOIN b ON s.employer_rk = b.employer_rk
