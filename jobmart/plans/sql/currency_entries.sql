-- Currency dictionary entries with the rate parsed and its reciprocal rounded half
-- away from zero to two places, by integer arithmetic (a building block).
SELECT fetched_at, position, code, name, rate_text, n,
       CASE WHEN n IS NULL OR n = 0 THEN NULL
            ELSE sign(n) * ((2 * (10::HUGEINT ** 14)::HUGEINT + abs(n)) // (2 * abs(n))) END AS cents
FROM (
  SELECT fetched_at, (i - 1)::INTEGER AS position, currency[i].code AS code, currency[i].name AS name,
         currency[i].rate AS rate_text,
         CASE WHEN regexp_matches(regexp_replace(currency[i].rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN (TRY_CAST(regexp_replace(currency[i].rate, '^\s+|\s+$', '', 'g') AS DECIMAL(30,12)) * (10::HUGEINT ** 12)::HUGEINT)::HUGEINT
         END AS n
  FROM currency_snapshots, generate_series(1, len(currency)) g(i)
)
