SELECT fetched_at, position, code AS currency_id, md5('HH' || code) AS currency_rk, name AS currency_name,
       rate_text,
       CASE WHEN cents IS NOT NULL AND abs(cents) < 100000 THEN (cents / 100)::DECIMAL(5,2) END AS currency_rub_rate
FROM ({currency_entries})
