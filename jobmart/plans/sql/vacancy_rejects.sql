WITH f AS (
  SELECT f.*, regexp_replace(salary."from", '^\s+|\s+$', '', 'g') AS sf, regexp_replace(salary."to", '^\s+|\s+$', '', 'g') AS st
  FROM vacancy_feed f
), r AS (
  SELECT load_ts, search_text, page, position, id,
    list_filter([
      CASE WHEN id IS NULL THEN 'missing_id' END,
      CASE WHEN employer.id IS NULL THEN 'missing_employer' END,
      CASE WHEN area.id IS NULL THEN 'missing_area' END,
      CASE WHEN salary."from" IS NOT NULL AND NOT (regexp_matches(sf, '^[+-]?[0-9]+$') AND TRY_CAST(sf AS INTEGER) IS NOT NULL) THEN 'bad_salary_from' END,
      CASE WHEN salary."to" IS NOT NULL AND NOT (regexp_matches(st, '^[+-]?[0-9]+$') AND TRY_CAST(st AS INTEGER) IS NOT NULL) THEN 'bad_salary_to' END,
      CASE WHEN length(rtrim(name, ' ')) > 100 THEN 'name_too_long' END,
      CASE WHEN length(rtrim(alternate_url, ' ')) > 200 THEN 'url_too_long' END,
      CASE WHEN employer.id IS NOT NULL AND md5('HH' || employer.id) NOT IN (SELECT employer_rk FROM employer_dim WHERE employer_rk IS NOT NULL) THEN 'unknown_employer' END,
      CASE WHEN salary.currency IS NOT NULL AND md5('HH' || salary.currency) NOT IN (SELECT currency_rk FROM currency_dim WHERE currency_rk IS NOT NULL) THEN 'unknown_currency' END,
      CASE WHEN area.id IS NOT NULL AND md5('HH' || area.id) NOT IN (SELECT location_rk FROM location_dim WHERE location_rk IS NOT NULL) THEN 'unknown_area' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM f
)
SELECT * FROM r WHERE len(reasons) > 0
