WITH d AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, h.employer_rk, count(*) AS n_open, count(DISTINCT h.vacancy_rk) AS n_vacancies
FROM d JOIN vacancy_hist h
  ON h.valid_from_dttm <= d.day + INTERVAL 12 HOUR AND d.day + INTERVAL 12 HOUR < h.valid_to_dttm
GROUP BY d.day, h.employer_rk
