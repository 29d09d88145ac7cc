WITH e AS (
  SELECT * FROM ({stage_currencies}) WHERE currency_id IS NOT NULL AND currency_rub_rate IS NOT NULL
), s AS (
  SELECT currency_id, fetched_at, arg_max(currency_rub_rate, position) AS currency_rub_rate
  FROM e GROUP BY currency_id, fetched_at
)
SELECT currency_id, fetched_at, currency_rub_rate,
       lag(currency_rub_rate) OVER (PARTITION BY currency_id ORDER BY fetched_at) AS prev_rub_rate,
       coalesce(lag(currency_rub_rate) OVER (PARTITION BY currency_id ORDER BY fetched_at) <> currency_rub_rate, false) AS changed
FROM s
