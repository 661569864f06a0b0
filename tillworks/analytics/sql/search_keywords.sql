SELECT
    min(word) AS keyword,
    count(DISTINCT search_id) AS searches,
    count(DISTINCT user_id) AS searchers,
    count(DISTINCT search_id) FILTER (result_count = 0) AS zero_result_searches
FROM (SELECT *, unnest(regexp_extract_all(query_text, '[^ \t\r\n]+')) AS word FROM product_search_logs)
GROUP BY lower(strip_accents(word))
