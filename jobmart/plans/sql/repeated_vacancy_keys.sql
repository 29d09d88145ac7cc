SELECT load_ts, id, count(*) AS n_rows,
       count(DISTINCT {'n': name, 'u': alternate_url, 'f': salary."from", 't': salary."to",
                       'c': salary.currency, 'g': salary.gross, 'e': employer.id, 'a': area.id}) AS n_states
FROM vacancy_feed
WHERE id IS NOT NULL
GROUP BY load_ts, id
HAVING count(*) > 1
