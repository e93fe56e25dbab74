WITH asked AS (
    SELECT r.seq, r.on_date, t.id AS traveler_id, count(c.id) AS open, max(c.date_start) AS since
    FROM requests r
    LEFT JOIN travelers t ON t.email = r.email
    LEFT JOIN staff_contracts c ON c.employee_id = t.id AND c.date_end IS NULL
    WHERE r.kind = 'end_contract'
    GROUP BY ALL
),
decided AS (
    SELECT *, min(seq) FILTER (on_date > since) OVER (PARTITION BY traveler_id) AS winner,
           CASE WHEN traveler_id IS NULL THEN ['rejected', 'unknown traveler']
                WHEN open = 0 OR winner < seq THEN ['rejected', 'no open contract']
                WHEN on_date IS NULL THEN ['ok', 'no end date given']
                WHEN on_date <= since THEN ['error', 'end is not after the start']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, traveler_id,
       if(seq = winner, open, 0) AS closed
FROM decided
