SELECT processed_dt, valid_from_dttm,
       coalesce(lead(valid_from_dttm) OVER (PARTITION BY vacancy_rk ORDER BY valid_from_dttm), valid_to_dttm) AS valid_to_dttm,
       source, vacancy_id, vacancy_rk, vacancy_name, vacancy_url, vacancy_sal_from, vacancy_sal_to,
       employer_rk, currency_rk, location_rk, vacancy_sal_gross_flg
FROM vacancy_hist
