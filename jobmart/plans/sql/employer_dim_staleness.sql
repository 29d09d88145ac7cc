WITH d AS (
  SELECT md5('HH' || id) AS employer_rk, fetched_at, name, site_url, md5('HH' || area.id) AS location_rk,
         row_number() OVER (PARTITION BY md5('HH' || id)
                            ORDER BY fetched_at DESC, name DESC NULLS LAST, site_url DESC NULLS LAST, area.id DESC NULLS LAST) AS rn
  FROM employer_docs WHERE id IS NOT NULL
), c AS (
  SELECT e.employer_rk, d.fetched_at AS latest_fetched_at,
         list_filter([
           CASE WHEN NOT (e.employer_name IS NOT DISTINCT FROM d.name OR (e.employer_name = 'None' AND d.name IS NULL)) THEN 'employer_name' END,
           CASE WHEN NOT (e.employer_url IS NOT DISTINCT FROM d.site_url OR (e.employer_url = 'None' AND d.site_url IS NULL)) THEN 'employer_url' END,
           CASE WHEN NOT (e.location_rk IS NOT DISTINCT FROM d.location_rk OR (e.location_rk = 'None' AND d.location_rk IS NULL)) THEN 'location_rk' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM employer_dim e JOIN d ON d.employer_rk = e.employer_rk AND d.rn = 1
)
SELECT * FROM c WHERE len(changed) > 0
