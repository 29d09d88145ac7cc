SELECT vacancy_name, vacancy_url
FROM vacancy_hist
WHERE valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00'
  AND upper(vacancy_name) LIKE upper('%analyst%') ESCAPE '\'
