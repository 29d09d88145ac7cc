SELECT processed_dt, valid_from_dttm,
       CASE WHEN row_number() OVER (PARTITION BY vacancy_rk ORDER BY valid_from_dttm DESC) = 2
                 AND valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00'
            THEN TIMESTAMP '2024-03-01 00:00:00' ELSE valid_to_dttm END AS valid_to_dttm,
       source, vacancy_id, vacancy_rk, vacancy_name, vacancy_url, vacancy_sal_from, vacancy_sal_to,
       employer_rk, currency_rk, location_rk, vacancy_sal_gross_flg
FROM vacancy_hist
