SELECT min(searches.query_text) AS query_text, count(DISTINCT search_id) AS freq
FROM product_search_logs AS searches
GROUP BY lower(strip_accents(searches.query_text))
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 20
