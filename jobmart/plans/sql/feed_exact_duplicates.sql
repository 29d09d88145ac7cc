SELECT load_ts, search_text, page, position, id, count(*) AS copies
FROM vacancy_feed
GROUP BY load_ts, search_text, page, position, id, name, alternate_url, salary, employer, area, published_at, snippet, ingested_at
HAVING count(*) > 1
