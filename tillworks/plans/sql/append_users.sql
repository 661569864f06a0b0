WITH RECURSIVE
-- include queue,
sign_ups AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY request_id) AS turn,
        request_id,
        lower(strip_accents(doc ->> 'email')) AS email,
        lower(strip_accents(doc ->> 'phone')) AS phone,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(length(doc ->> 'full_name') > 100, true)
                OR coalesce(length(doc ->> 'email') > 100, true)
                OR coalesce(length(doc ->> 'password_hash') > 255, true)
                OR length(doc ->> 'phone') > 15 THEN 'invalid'
        END AS fault
    FROM queue
    WHERE verb = 'insert' AND entity = 'shop_users'
),
-- One step per request, carrying the lists of the emails and phones that are taken.
steps (turn, request_id, outcome, emails, phones) AS (
    SELECT
        0::BIGINT,
        NULL::BIGINT,
        NULL::VARCHAR,
        (SELECT list(email) FROM sign_ups WHERE email IN (SELECT lower(strip_accents(email)) FROM shop_users)),
        (SELECT list(phone) FROM sign_ups WHERE phone IN (SELECT lower(strip_accents(phone)) FROM shop_users))
    UNION ALL
    SELECT
        sign_ups.turn,
        sign_ups.request_id,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN list_contains(emails, email) THEN 'duplicate_email'
            WHEN list_contains(phones, phone) THEN 'duplicate_phone'
            ELSE 'inserted'
        END AS verdict,
        if(verdict = 'inserted', list_append(emails, email), emails),
        if(verdict = 'inserted', list_append(phones, phone), phones)
    FROM steps JOIN sign_ups ON sign_ups.turn = steps.turn + 1
)
SELECT
    request_id,
    outcome,
    if(outcome = 'inserted', (SELECT coalesce(max(user_id), 0) FROM shop_users), NULL)
        + row_number() OVER (PARTITION BY outcome ORDER BY request_id) AS user_id
FROM steps
WHERE turn > 0
