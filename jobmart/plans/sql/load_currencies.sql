WITH v AS (
  SELECT fetched_at, position, code AS currency_id, md5('HH' || code) AS currency_rk,
         CASE WHEN length(name) > 50 THEN left(name, 50) ELSE name END AS currency_name,
         (cents / 100)::DECIMAL(5,2) AS currency_rub_rate
  FROM ({currency_entries})
  WHERE code IS NOT NULL AND n IS NOT NULL AND n <> 0 AND abs(cents) < 100000
    AND (name IS NULL OR length(rtrim(name, ' ')) <= 50)
), b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_rk ORDER BY fetched_at DESC, position DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT CASE WHEN b.currency_rk IS NOT NULL THEN b.fetched_at ELSE s.processed_dttm END AS processed_dttm,
       CASE WHEN b.currency_rk IS NOT NULL THEN b.fetched_at::DATE ELSE s.processed_dt END AS processed_dt,
       CASE WHEN s.currency_rk IS NOT NULL THEN s.source ELSE 'HH' END AS source,
       CASE WHEN s.currency_rk IS NOT NULL THEN s.currency_id ELSE b.currency_id END AS currency_id,
       coalesce(s.currency_rk, b.currency_rk) AS currency_rk,
       CASE WHEN b.currency_rk IS NOT NULL THEN b.currency_name ELSE s.currency_name END AS currency_name,
       CASE WHEN b.currency_rk IS NOT NULL THEN b.currency_rub_rate ELSE s.currency_rub_rate END AS currency_rub_rate
FROM currency_dim s FULL OUTER JOIN b ON s.currency_rk = b.currency_rk
