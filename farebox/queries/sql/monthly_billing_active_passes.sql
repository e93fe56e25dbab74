WITH accounts AS (
    SELECT id AS traveler_id, DATE '2024-02-01' AS first_day
    FROM travelers
    WHERE id NOT IN (SELECT traveler_id FROM bills WHERE bill_year = 2024 AND bill_month = 2)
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
            WHERE s.traveler_id = a.traveler_id AND s.status = 'Registered'
              AND a.first_day >= s.date_subscribed
              AND a.first_day <= CAST(s.date_subscribed + to_months(o.duration_months) AS DATE)) AS passes,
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
SELECT traveler_id,
       (SELECT coalesce(max(id), 0) FROM bills) + row_number() OVER (ORDER BY traveler_id) AS bill_id,
       rides, CAST(passes AS DOUBLE) AS passes, discount, CAST(amount AS DOUBLE) AS amount
FROM priced
WHERE amount > 0 AND coalesce(discount, 0) BETWEEN 0 AND 100
