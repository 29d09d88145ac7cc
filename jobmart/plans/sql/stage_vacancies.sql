SELECT load_ts, search_text, page, position, load_ts::DATE AS processed_dt, 'HH' AS source,
       id AS vacancy_id, md5('HH' || id) AS vacancy_rk, name AS vacancy_name, alternate_url AS vacancy_url,
       CASE WHEN regexp_matches(regexp_replace(salary."from", '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(salary."from", '^\s+|\s+$', '', 'g') AS INTEGER) END AS vacancy_sal_from,
       CASE WHEN regexp_matches(regexp_replace(salary."to", '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(salary."to", '^\s+|\s+$', '', 'g') AS INTEGER) END AS vacancy_sal_to,
       md5('HH' || employer.id) AS employer_rk, md5('HH' || salary.currency) AS currency_rk,
       md5('HH' || area.id) AS location_rk,
       CASE WHEN salary.gross THEN 1 WHEN NOT salary.gross THEN 0 END AS vacancy_sal_gross_flg
FROM vacancy_feed
