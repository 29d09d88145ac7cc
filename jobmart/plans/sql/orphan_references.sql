SELECT 'employer' AS table_name, e.employer_rk AS row_key, 'location_rk' AS column_name, e.location_rk AS missing_value
FROM employer_dim e WHERE e.location_rk IS NOT NULL AND e.location_rk NOT IN (SELECT location_rk FROM location_dim WHERE location_rk IS NOT NULL)
UNION ALL
SELECT 'vacancy', v.vacancy_rk || '|' || strftime(v.valid_from_dttm, '%Y-%m-%d %H:%M:%S.%f'), 'employer_rk', v.employer_rk
FROM vacancy_hist v WHERE v.employer_rk IS NOT NULL AND v.employer_rk NOT IN (SELECT employer_rk FROM employer_dim WHERE employer_rk IS NOT NULL)
UNION ALL
SELECT 'vacancy', v.vacancy_rk || '|' || strftime(v.valid_from_dttm, '%Y-%m-%d %H:%M:%S.%f'), 'currency_rk', v.currency_rk
FROM vacancy_hist v WHERE v.currency_rk IS NOT NULL AND v.currency_rk NOT IN (SELECT currency_rk FROM currency_dim WHERE currency_rk IS NOT NULL)
UNION ALL
SELECT 'vacancy', v.vacancy_rk || '|' || strftime(v.valid_from_dttm, '%Y-%m-%d %H:%M:%S.%f'), 'location_rk', v.location_rk
FROM vacancy_hist v WHERE v.location_rk IS NOT NULL AND v.location_rk NOT IN (SELECT location_rk FROM location_dim WHERE location_rk IS NOT NULL)
