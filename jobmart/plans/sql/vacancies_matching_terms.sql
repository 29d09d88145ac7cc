WITH t AS (SELECT DISTINCT upper(trim(x)) AS term
           FROM unnest(string_split('Developer, Analyst, SQL, Python', ',')) u(x) WHERE trim(x) <> ''),
m AS (
  SELECT f.load_ts, f.search_text, f.page, f.position, f.id, f.name,
         (SELECT count(*) FROM t WHERE contains(upper(f.name), t.term))::INTEGER AS n_terms
  FROM vacancy_feed f
)
SELECT * FROM m WHERE n_terms > 0
