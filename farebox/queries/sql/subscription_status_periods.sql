WITH entries AS (
    SELECT min(id) AS id, user_email, subscription_code, modification_datetime, old_status, new_status
    FROM status_archive
    GROUP BY ALL
)
SELECT id AS entry_id, user_email AS email, subscription_code AS offer_code, new_status AS status,
       modification_datetime AS valid_from, lead(modification_datetime) OVER trail AS valid_to,
       CASE WHEN old_status = lag(new_status) OVER trail THEN 'continues'
            WHEN old_status = 'Incomplete' THEN 'opens'
            ELSE 'broken' END AS link
FROM entries
WINDOW trail AS (
    PARTITION BY user_email, subscription_code, CASE WHEN user_email IS NULL THEN id END
    ORDER BY modification_datetime, id
)
