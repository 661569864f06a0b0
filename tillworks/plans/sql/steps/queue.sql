-- Each request once. `doc` is its payload if that is a JSON object; `ints` and `amounts` map the
-- names of its fields to their values, where those are an int and a decimal(12, 2).
distinct_requests AS (
    SELECT DISTINCT
        *,
        if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS doc
    FROM write_requests
),
payload_fields AS (
    SELECT request_id, name, json_extract_string(doc, '/' || name) AS text
    FROM (SELECT DISTINCT request_id, doc, unnest(json_keys(doc)) AS name FROM distinct_requests)
),
payload_numbers AS (
    SELECT
        request_id,
        map_from_entries(list((
            name, try_cast(regexp_extract(text, '^[+-]?\d+$') AS INTEGER)
        ))) AS ints,
        map_from_entries(list((
            name, try_cast(regexp_extract(text, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS DECIMAL(12, 2))
        ))) AS amounts
    FROM payload_fields
    GROUP BY request_id
),
queue AS (
    SELECT *, json_keys(doc) AS given FROM distinct_requests LEFT JOIN payload_numbers USING (request_id)
)
