WITH r AS (
  SELECT vacancy_rk, valid_to_dttm,
         lead(valid_from_dttm) OVER (PARTITION BY vacancy_rk ORDER BY valid_from_dttm) AS nxt
  FROM vacancy_hist
), g AS (
  SELECT vacancy_rk, count(*) AS n_versions,
         count(*) FILTER (WHERE valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00') AS n_open,
         count(*) FILTER (WHERE nxt IS NOT NULL AND valid_to_dttm > nxt) AS n_overlaps,
         max(date_diff('microsecond', nxt, valid_to_dttm)) FILTER (WHERE nxt IS NOT NULL AND valid_to_dttm > nxt) AS max_overlap_us
  FROM r GROUP BY vacancy_rk
)
SELECT * FROM g WHERE n_open <> 1 OR n_overlaps > 0
