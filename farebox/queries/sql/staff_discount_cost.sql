WITH accounts AS (
    SELECT t.id AS traveler_id, CAST(m.first_day AS DATE) AS first_day
    FROM travelers t,
         generate_series(DATE '2023-07-01', DATE '2024-02-01', INTERVAL 1 MONTH) m (first_day)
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
SELECT service.name AS service, first_day AS month, count(*) AS staff,
       CAST(sum(gross) AS DOUBLE) AS gross, CAST(sum(gross) - sum(amount) AS DOUBLE) AS waived
FROM priced
WHERE discount IS NOT NULL
GROUP BY 1, 2
