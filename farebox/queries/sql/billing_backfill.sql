WITH runs AS (
    SELECT seq, bill_year, bill_month,
           CASE WHEN bill_year IS NULL OR bill_month IS NULL THEN ['ok', 'no month given']
                WHEN bill_month NOT BETWEEN 1 AND 12 THEN ['error', 'month is not from 1 to 12']
                WHEN (bill_year, bill_month) >= (2024, 3) THEN ['rejected', 'month is not over']
                ELSE ['ok', 'applied'] END AS verdict
    FROM requests
    WHERE kind = 'generate_bill'
),
months AS (
    SELECT bill_year, bill_month, min(seq) AS seq FROM runs WHERE verdict[2] = 'applied' GROUP BY ALL
),
accounts AS (
    SELECT m.seq, t.id AS traveler_id, make_date(m.bill_year, m.bill_month, 1) AS first_day
    FROM travelers t, months m
    WHERE NOT EXISTS (
        FROM bills b
        WHERE b.traveler_id = t.id AND b.bill_year = m.bill_year AND b.bill_month = m.bill_month
    )
),
parts AS (
    SELECT a.*,
           (SELECT count(DISTINCT j.id)
            FROM journeys j
            WHERE j.traveler_id = a.traveler_id
              AND date_trunc('month', j.start_time) = a.first_day) AS rides,
           (SELECT round(coalesce(sum(CAST(o.price AS DECIMAL(30, 8))), 0), 2)
            FROM subscriptions s
            JOIN offers o ON o.code = s.offer_code
            WHERE s.traveler_id = a.traveler_id AND s.status = 'Registered') AS passes,
           (SELECT v
            FROM staff_contracts c
            JOIN services v ON v.name = c.service_name
            WHERE c.employee_id = a.traveler_id
              AND a.first_day BETWEEN c.date_start AND coalesce(c.date_end, a.first_day)
            ORDER BY c.date_start DESC, c.id DESC
            LIMIT 1) AS service
    FROM accounts a
),
priced AS (
    SELECT *, service.discount AS discount,
           CAST(10 * rides + passes AS DECIMAL(20, 2)) AS gross,
           round(gross * (100 - coalesce(service.discount, 0)) * 0.01, 2) AS amount
    FROM parts
)
SELECT r.seq, r.verdict[1] AS outcome, r.verdict[2] AS reason,
       count(p.amount) AS new_bills, CAST(coalesce(sum(p.amount), 0) AS DOUBLE) AS total
FROM runs r
LEFT JOIN priced p ON p.seq = r.seq AND p.amount <> 0
GROUP BY ALL
