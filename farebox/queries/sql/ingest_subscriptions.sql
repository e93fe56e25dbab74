WITH asked AS (
    SELECT r.seq, r.on_date, t.id AS traveler_id,
           EXISTS (FROM offers WHERE code = r.offer_code) AS offer_known,
           EXISTS (
               FROM subscriptions s
               WHERE s.traveler_id = t.id AND s.status IN ('Pending', 'Incomplete')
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
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, traveler_id,
       if(outcome = 'ok', (SELECT coalesce(max(id), 0) FROM subscriptions)
           + count(*) FILTER (outcome = 'ok') OVER (ORDER BY seq), NULL) AS subscription_id
FROM decided
