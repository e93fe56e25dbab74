WITH price_updates AS (
    SELECT r.received_at, r.offer_code, r.price,
           lag(r.price, 1, o.price) OVER (PARTITION BY r.offer_code ORDER BY r.seq) AS old_price
    FROM requests r
    JOIN offers o ON o.code = r.offer_code
    WHERE r.kind = 'update_offer_price' AND r.price > 0
      AND greatest(r.price, o.price) < 99999999.995
),
status_updates AS (
    SELECT r.received_at, s.traveler_id, s.offer_code, r.status,
           lag(r.status, 1, s.status) OVER (PARTITION BY s.id ORDER BY r.seq) AS old_status
    FROM requests r
    JOIN subscriptions s ON s.id = r.subscription_id
    WHERE r.kind = 'update_status' AND r.status IN ('Registered', 'Pending', 'Incomplete')
)
SELECT 'price' AS history, offer_code, NULL AS email, modification_datetime AS modified_at,
       old_price, new_price, NULL AS old_status, NULL AS new_status
FROM price_archive
UNION ALL
SELECT 'price', offer_code, NULL, received_at,
       CAST(CAST(CAST(old_price AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE),
       CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE), NULL, NULL
FROM price_updates
WHERE price <> old_price
UNION ALL
SELECT 'status', subscription_code, user_email, modification_datetime, NULL, NULL, old_status, new_status
FROM status_archive
UNION ALL
SELECT 'status', u.offer_code, t.email, u.received_at, NULL, NULL, u.old_status, u.status
FROM status_updates u
LEFT JOIN travelers t ON t.id = u.traveler_id
WHERE u.status <> u.old_status
