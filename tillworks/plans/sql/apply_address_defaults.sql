WITH
-- include queue
SELECT
    request_id,
    user_id,
    doc ->> 'house_no' AS house_no,
    doc ->> 'street' AS street,
    doc ->> 'city' AS city,
    doc ->> 'state' AS state,
    doc ->> 'pincode' AS pincode,
    if('country' IN given, doc ->> 'country', 'India') AS country,
    CASE
        WHEN 'address_type' NOT IN given OR lower(doc ->> 'address_type') = 'home' THEN 'Home'
        WHEN lower(doc ->> 'address_type') = 'office' THEN 'Office'
        ELSE doc ->> 'address_type'
    END AS address_type
FROM queue
WHERE verb = 'insert' AND entity = 'addresses' AND doc IS NOT NULL
