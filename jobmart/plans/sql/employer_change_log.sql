WITH r AS (
  SELECT id, fetched_at, name, site_url, area.id AS area_id,
         lag(name) OVER w AS pn, lag(site_url) OVER w AS ps, lag(area.id) OVER w AS pa,
         row_number() OVER w AS rn
  FROM employer_docs WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, name NULLS FIRST, site_url NULLS FIRST, area.id NULLS FIRST)
), c AS (
  SELECT id, fetched_at,
         list_filter([CASE WHEN name IS DISTINCT FROM pn THEN 'name' END,
                      CASE WHEN site_url IS DISTINCT FROM ps THEN 'site_url' END,
                      CASE WHEN area_id IS DISTINCT FROM pa THEN 'area' END], lambda x: x IS NOT NULL) AS changed
  FROM r WHERE rn > 1
)
SELECT * FROM c WHERE len(changed) > 0
