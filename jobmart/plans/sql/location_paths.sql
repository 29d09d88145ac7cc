WITH RECURSIVE l AS (
  SELECT DISTINCT location_rk, location_id, location_lvl, parent_location_rk FROM location_dim
), walk(start_rk, at_rk, at_lvl, at_parent, visited, ids, done, complete) AS (
  SELECT location_rk, location_rk, location_lvl, parent_location_rk, [location_rk], [location_id], false, NULL::BOOLEAN FROM l
  UNION ALL
  SELECT w.start_rk,
         coalesce(CASE WHEN list_contains(w.visited, p.location_rk) THEN NULL ELSE p.location_rk END, w.at_rk),
         CASE WHEN p.location_rk IS NULL OR list_contains(w.visited, p.location_rk) THEN w.at_lvl ELSE p.location_lvl END,
         CASE WHEN p.location_rk IS NULL OR list_contains(w.visited, p.location_rk) THEN w.at_parent ELSE p.parent_location_rk END,
         CASE WHEN p.location_rk IS NULL OR list_contains(w.visited, p.location_rk) THEN w.visited ELSE list_append(w.visited, p.location_rk) END,
         CASE WHEN p.location_rk IS NULL OR list_contains(w.visited, p.location_rk) THEN w.ids ELSE list_append(w.ids, p.location_id) END,
         p.location_rk IS NULL OR list_contains(w.visited, p.location_rk),
         CASE WHEN p.location_rk IS NULL THEN coalesce(w.at_lvl = 'LVL1', false)
              WHEN list_contains(w.visited, p.location_rk) THEN false END
  FROM walk w LEFT JOIN l p ON p.location_rk = w.at_parent
  WHERE NOT w.done
)
SELECT start_rk AS location_rk, at_rk AS root_rk, len(ids)::INTEGER AS depth, list_reverse(ids) AS path, complete
FROM walk WHERE done
