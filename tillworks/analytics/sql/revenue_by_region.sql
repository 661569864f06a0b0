WITH
-- include sales
SELECT
    lower(trim(country, ' ')) AS country,
    lower(trim(state, ' ')) AS state,
    lower(trim(city, ' ')) AS city,
    count(*) AS orders_count,
    count(DISTINCT counted.user_id) AS buyers,
    sum(total_amount)::DECIMAL(22, 2) AS revenue,
    sum(coalesce(shipping_amount, 0))::DECIMAL(22, 2) AS shipping
FROM counted LEFT JOIN addresses USING (address_id)
GROUP BY ALL
