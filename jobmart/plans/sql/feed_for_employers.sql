SELECT load_ts, search_text, page, position, id, name, employer.id AS employer_id
FROM vacancy_feed WHERE employer.id IN ('990001')
