WITH r AS (
  SELECT vacancy_rk, valid_from_dttm, vacancy_sal_from, vacancy_sal_to, currency_rk, vacancy_sal_gross_flg,
         lag(vacancy_sal_from) OVER w AS pf, lag(vacancy_sal_to) OVER w AS pt,
         lag(currency_rk) OVER w AS pc, lag(vacancy_sal_gross_flg) OVER w AS pg,
         row_number() OVER w AS rn
  FROM vacancy_hist WINDOW w AS (PARTITION BY vacancy_rk ORDER BY valid_from_dttm)
)
SELECT vacancy_rk, valid_from_dttm, pf AS old_sal_from, pt AS old_sal_to, pc AS old_currency_rk,
       vacancy_sal_from AS new_sal_from, vacancy_sal_to AS new_sal_to, currency_rk AS new_currency_rk
FROM r
WHERE rn > 1 AND (vacancy_sal_from IS DISTINCT FROM pf OR vacancy_sal_to IS DISTINCT FROM pt
                  OR currency_rk IS DISTINCT FROM pc OR vacancy_sal_gross_flg IS DISTINCT FROM pg)
