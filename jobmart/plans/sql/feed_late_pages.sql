SELECT load_ts, search_text, page, count(*) AS rows, min(ingested_at) AS first_ingested_at,
       date_diff('microsecond', load_ts, min(ingested_at)) AS lateness_us
FROM vacancy_feed
GROUP BY load_ts, search_text, page
HAVING min(ingested_at) > load_ts + INTERVAL 24 HOUR
