WITH accounts AS (
    SELECT id AS bill_id, traveler_id, make_date(bill_year, bill_month, 1) AS first_day,
           round(CAST(amount AS DECIMAL(30, 8)), 2) AS billed
    FROM bills
    WHERE bill_month BETWEEN 1 AND 12 AND bill_year BETWEEN 1 AND 9999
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
SELECT bill_id, traveler_id, rides, CAST(billed AS DOUBLE) AS billed,
       CAST(amount AS DOUBLE) AS repriced, CAST(amount - priced.billed AS DOUBLE) AS difference
FROM priced
WHERE amount <> priced.billed
