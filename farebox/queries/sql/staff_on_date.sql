WITH dates (on_date) AS (VALUES (DATE '2023-06-30'), (DATE '2024-01-01'), (DATE '2024-01-15'))
SELECT d.on_date, t.login
FROM staff_contracts c
JOIN travelers t ON t.id = c.employee_id AND t.login IS NOT NULL
JOIN dates d ON d.on_date BETWEEN c.date_start AND coalesce(c.date_end, d.on_date)
ORDER BY 1, 2
