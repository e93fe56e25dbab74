WITH status_updates AS (
    SELECT r.seq, r.received_at, r.subscription_id, s.traveler_id, s.offer_code, r.status,
           lag(r.status, 1, s.status) OVER (PARTITION BY s.id ORDER BY r.seq) AS old_status
    FROM requests r
    JOIN subscriptions s ON s.id = r.subscription_id
    WHERE r.kind = 'update_status' AND r.status IN ('Registered', 'Pending', 'Incomplete')
)
SELECT u.seq, t.email, u.offer_code AS sub, u.received_at AS modification,
       u.old_status, u.status AS new_status
FROM status_updates u
LEFT JOIN travelers t ON t.id = u.traveler_id
WHERE u.status <> u.old_status
ORDER BY 4
