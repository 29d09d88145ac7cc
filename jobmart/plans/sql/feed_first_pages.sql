WITH p AS (
  SELECT load_ts, search_text, page,
         dense_rank() OVER (PARTITION BY load_ts, search_text ORDER BY page) AS r
  FROM (SELECT DISTINCT load_ts, search_text, page FROM vacancy_feed)
)
SELECT f.load_ts, f.search_text, f.page, f.position, f.id
FROM vacancy_feed f JOIN p USING (load_ts, search_text, page)
WHERE p.r <= 2
