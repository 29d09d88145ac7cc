SELECT DISTINCT search_text, replace(search_text, ',', ' OR') AS api_query FROM vacancy_feed
