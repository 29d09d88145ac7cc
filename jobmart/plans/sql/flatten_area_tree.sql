WITH roots AS (
  SELECT id, parent_id, name, areas, row_number() OVER (ORDER BY id) AS rord FROM area_tree
), nodes AS (
  SELECT rord, 0 AS i, -1 AS j, 1 AS depth, id, parent_id, name FROM roots
  UNION ALL
  SELECT rord, i, -1, 2, areas[i].id, areas[i].parent_id, areas[i].name
  FROM roots, generate_series(1, len(areas)) g(i) WHERE areas[i] IS NOT NULL
  UNION ALL
  SELECT rord, i, j, 3, areas[i].areas[j].id, areas[i].areas[j].parent_id, areas[i].areas[j].name
  FROM roots, generate_series(1, len(areas)) g(i), generate_series(1, len(areas[i].areas)) h(j)
  WHERE areas[i] IS NOT NULL AND areas[i].areas[j] IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY rord, i, j) - 1)::INTEGER AS visit, 'LVL' || depth AS location_lvl,
       id AS location_id, md5('HH' || id) AS location_rk, name AS location_name,
       parent_id AS parent_location_id, md5('HH' || parent_id) AS parent_location_rk
FROM nodes
