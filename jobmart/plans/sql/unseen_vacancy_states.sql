WITH s AS (
  SELECT vacancy_id, vacancy_rk, vacancy_name, vacancy_url, vacancy_sal_from, vacancy_sal_to, currency_rk,
         location_rk, vacancy_sal_gross_flg, min(load_ts) AS first_load_ts, count(*) AS n_rows
  FROM ({stage_vacancies}) WHERE vacancy_id IS NOT NULL
  GROUP BY ALL
)
SELECT s.* FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM vacancy_hist h
  WHERE h.vacancy_id IS NOT DISTINCT FROM s.vacancy_id AND h.vacancy_rk IS NOT DISTINCT FROM s.vacancy_rk
    AND h.vacancy_name IS NOT DISTINCT FROM s.vacancy_name AND h.vacancy_url IS NOT DISTINCT FROM s.vacancy_url
    AND h.vacancy_sal_from IS NOT DISTINCT FROM s.vacancy_sal_from AND h.vacancy_sal_to IS NOT DISTINCT FROM s.vacancy_sal_to
    AND h.currency_rk IS NOT DISTINCT FROM s.currency_rk AND h.location_rk IS NOT DISTINCT FROM s.location_rk
    AND h.vacancy_sal_gross_flg IS NOT DISTINCT FROM s.vacancy_sal_gross_flg)
