WITH status_updates AS (
    SELECT r.seq, r.received_at, r.subscription_id, s.traveler_id, s.offer_code, r.status,
           lag(r.status, 1, s.status) OVER (PARTITION BY s.id ORDER BY r.seq) AS old_status
    FROM requests r
    JOIN subscriptions s ON s.id = r.subscription_id
    WHERE r.kind = 'update_status' AND r.status IN ('Registered', 'Pending', 'Incomplete')
),
decided AS (
    SELECT r.seq, u.old_status,
           coalesce(
               (SELECT arg_max(status, seq) FROM status_updates WHERE subscription_id = s.id), s.status
           ) AS final_status,
           CASE WHEN r.status NOT IN ('Registered', 'Pending', 'Incomplete')
                    THEN ['rejected', 'unknown status']
                WHEN s.id IS NULL THEN ['rejected', 'unknown subscription']
                WHEN r.status IS NULL THEN ['error', 'status is missing']
                ELSE ['ok', 'applied'] END AS verdict
    FROM requests r
    LEFT JOIN subscriptions s ON s.id = r.subscription_id
    LEFT JOIN status_updates u ON u.seq = r.seq
    WHERE r.kind = 'update_status'
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, old_status, final_status FROM decided
