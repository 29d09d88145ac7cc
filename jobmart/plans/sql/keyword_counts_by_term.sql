WITH t AS (
  SELECT DISTINCT search_text, regexp_replace(x, '^\s+|\s+$', '', 'g') AS term
  FROM (SELECT DISTINCT search_text FROM vacancy_feed), unnest(string_split(search_text, ',')) u(x)
), t2 AS (SELECT * FROM t WHERE term <> ''),
cur AS (SELECT vacancy_name FROM vacancy_hist WHERE valid_to_dttm = TIMESTAMP '9999-12-31 00:00:00')
SELECT t2.search_text, t2.term,
       (SELECT count(*) FROM cur WHERE contains(upper(cur.vacancy_name), upper(t2.term))) AS n_current
FROM t2
