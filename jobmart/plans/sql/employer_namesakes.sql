SELECT employer_name, count(DISTINCT employer_rk) AS n_employers,
       list_sort(list_distinct(list(employer_id))) AS employer_ids
FROM employer_dim GROUP BY employer_name HAVING count(DISTINCT employer_rk) >= 2
