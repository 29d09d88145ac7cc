SELECT employer.id AS employer_id, count(*) AS n_rows, count(DISTINCT id)::DOUBLE AS n_vacancies
FROM vacancy_feed WHERE employer.id IS NOT NULL GROUP BY employer.id
