SELECT vacancy_rk, valid_from_dttm, valid_to_dttm, vacancy_id, vacancy_name, vacancy_sal_from, vacancy_sal_to,
       employer_rk, currency_rk, location_rk, count(*) OVER (PARTITION BY vacancy_rk) AS n_valid
FROM vacancy_hist
WHERE valid_from_dttm <= TIMESTAMP '2024-02-20 12:00:00' AND TIMESTAMP '2024-02-20 12:00:00' < valid_to_dttm
