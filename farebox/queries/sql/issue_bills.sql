WITH asked AS (
    SELECT r.seq, t.id AS traveler_id, r.bill_year, r.bill_month,
           b.id AS stored_id, b.amount AS stored_amount,
           r.bill_year > 2024 OR (r.bill_year = 2024 AND r.bill_month > 2) AS unfinished
    FROM requests r
    LEFT JOIN travelers t ON t.email = r.email
    LEFT JOIN bills b
        ON b.traveler_id = t.id AND b.bill_year = r.bill_year AND b.bill_month = r.bill_month
    WHERE r.kind = 'add_bill'
),
accounts AS (
    SELECT traveler_id, bill_year, bill_month, min(seq) AS seq,
           make_date(bill_year, bill_month, 1) AS first_day
    FROM asked
    WHERE traveler_id IS NOT NULL AND stored_id IS NULL
      AND NOT unfinished AND bill_month BETWEEN 1 AND 12
    GROUP BY traveler_id, bill_year, bill_month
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
),
issued AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM bills) + row_number() OVER (ORDER BY seq) AS id
    FROM priced
    WHERE amount <> 0
),
decided AS (
    SELECT a.seq,
           CASE WHEN a.traveler_id IS NULL THEN ['rejected', 'unknown traveler']
                WHEN a.unfinished THEN ['rejected', 'month is not over']
                WHEN a.stored_id IS NOT NULL OR i.seq < a.seq
                    THEN ['rejected', 'month is already billed']
                WHEN a.bill_year IS NULL OR a.bill_month IS NULL THEN ['ok', 'no month given']
                WHEN a.bill_month NOT BETWEEN 1 AND 12 THEN ['error', 'month is not from 1 to 12']
                WHEN i.id IS NULL THEN ['ok', 'nothing to bill']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked a
    LEFT JOIN issued i USING (traveler_id, bill_year, bill_month)
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason,
       id AS bill_id, CAST(amount AS DOUBLE) AS amount, discount
FROM decided
LEFT JOIN issued USING (seq)
