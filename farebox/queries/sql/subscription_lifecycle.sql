WITH status_updates AS (
    SELECT r.seq, r.received_at, r.subscription_id, s.traveler_id, s.offer_code, r.status,
           lag(r.status, 1, s.status) OVER (PARTITION BY s.id ORDER BY r.seq) AS old_status
    FROM requests r
    JOIN subscriptions s ON s.id = r.subscription_id
    WHERE r.kind = 'update_status' AND r.status IN ('Registered', 'Pending', 'Incomplete')
),
asked AS (
    SELECT r.seq, r.on_date, t.id AS traveler_id,
           EXISTS (FROM offers WHERE code = r.offer_code) AS offer_known,
           EXISTS (
               FROM subscriptions s
               WHERE s.traveler_id = t.id AND coalesce((
                   SELECT arg_max(u.status, u.seq)
                   FROM status_updates u
                   WHERE u.subscription_id = s.id AND u.seq < r.seq
               ), s.status) IN ('Pending', 'Incomplete')
           ) AS busy
    FROM requests r
    LEFT JOIN travelers t ON t.email = r.email
    WHERE r.kind = 'add_subscription'
),
decided AS (
    SELECT seq, traveler_id,
           min(seq) FILTER (offer_known AND NOT busy AND on_date IS NOT NULL)
               OVER (PARTITION BY traveler_id) AS winner,
           CASE WHEN traveler_id IS NULL THEN ['rejected', 'unknown traveler']
                WHEN NOT offer_known THEN ['rejected', 'unknown offer']
                WHEN busy OR winner < seq THEN ['rejected', 'traveler has an unfinished subscription']
                WHEN on_date IS NULL THEN ['error', 'date is missing']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
),
updates AS (
    SELECT r.seq, r.subscription_id,
           CASE WHEN r.status NOT IN ('Registered', 'Pending', 'Incomplete')
                    THEN ['rejected', 'unknown status']
                WHEN s.id IS NULL THEN ['rejected', 'unknown subscription']
                WHEN r.status IS NULL THEN ['error', 'status is missing']
                ELSE ['ok', 'applied'] END AS verdict
    FROM requests r
    LEFT JOIN subscriptions s ON s.id = r.subscription_id
    WHERE r.kind = 'update_status'
)
SELECT seq, 'add_subscription' AS kind, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'ok', (SELECT coalesce(max(id), 0) FROM subscriptions)
           + count(*) FILTER (outcome = 'ok') OVER (ORDER BY seq), NULL) AS subscription_id
FROM decided
UNION ALL
SELECT seq, 'update_status', verdict[1], verdict[2], if(verdict[1] = 'ok', subscription_id, NULL)
FROM updates
