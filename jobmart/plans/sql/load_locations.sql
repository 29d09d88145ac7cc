WITH n AS (
  SELECT visit, location_lvl, location_id, location_rk,
         coalesce(location_name, 'None') AS location_name,
         coalesce(parent_location_id, 'None') AS parent_location_id,
         md5('HH' || coalesce(parent_location_id, 'None')) AS parent_location_rk
  FROM ({flatten_area_tree})
), v AS (
  SELECT * FROM n WHERE location_id IS NOT NULL AND length(rtrim(location_name, ' ')) <= 100
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_rk ORDER BY visit) AS rn FROM v) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_rk ORDER BY visit DESC) AS rn FROM v) WHERE rn = 1
), b AS (
  SELECT f.location_rk, f.location_lvl, f.location_id, f.parent_location_id, f.parent_location_rk,
         left(l.location_name, 100) AS location_name
  FROM f JOIN l USING (location_rk)
)
SELECT CASE WHEN b.location_rk IS NOT NULL THEN TIMESTAMP '2024-03-01 05:00:00' ELSE s.processed_dttm END AS processed_dttm,
       CASE WHEN b.location_rk IS NOT NULL THEN DATE '2024-03-01' ELSE s.processed_dt END AS processed_dt,
       CASE WHEN s.location_rk IS NOT NULL THEN s.source ELSE 'HH' END AS source,
       CASE WHEN s.location_rk IS NOT NULL THEN s.location_lvl ELSE b.location_lvl END AS location_lvl,
       CASE WHEN s.location_rk IS NOT NULL THEN s.location_id ELSE b.location_id END AS location_id,
       coalesce(s.location_rk, b.location_rk) AS location_rk,
       CASE WHEN b.location_rk IS NOT NULL THEN b.location_name ELSE s.location_name END AS location_name,
       CASE WHEN s.location_rk IS NOT NULL THEN s.parent_location_id ELSE b.parent_location_id END AS parent_location_id,
       CASE WHEN s.location_rk IS NOT NULL THEN s.parent_location_rk ELSE b.parent_location_rk END AS parent_location_rk
FROM location_dim s FULL OUTER JOIN b ON s.location_rk = b.location_rk
