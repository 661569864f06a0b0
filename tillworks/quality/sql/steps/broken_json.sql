-- DuckDB's parser lets trailing commas and non-finite numbers pass, so those are looked for apart.
broken_json AS (
    SELECT DISTINCT gateway_response
    FROM payments
    WHERE NOT json_valid(gateway_response)
        OR regexp_matches(
            regexp_replace(gateway_response, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i)nan|inf'
        )
)
