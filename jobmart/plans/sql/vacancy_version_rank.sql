SELECT vacancy_rk, valid_from_dttm,
       row_number() OVER (PARTITION BY vacancy_rk ORDER BY valid_from_dttm DESC)::INTEGER AS version_rank,
       valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00' AS is_open,
       count(*) OVER (PARTITION BY vacancy_rk) AS n_versions,
       count(*) FILTER (WHERE valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00') OVER (PARTITION BY vacancy_rk) AS n_open
FROM vacancy_hist
