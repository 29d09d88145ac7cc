SELECT id, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
       count(DISTINCT load_ts) AS n_extracts, count(*) AS n_rows,
       count(DISTINCT employer.id) AS n_employers
FROM vacancy_feed WHERE id IS NOT NULL GROUP BY id
