WITH dates (on_date) AS (VALUES (DATE '2023-06-30'), (DATE '2024-01-01'), (DATE '2024-01-15')),
contracts AS (
    SELECT c.*
    FROM staff_contracts c
    JOIN travelers t ON t.id = c.employee_id AND t.login IS NOT NULL
)
SELECT d.on_date, t.lastname, t.firstname,
       if(t.id IN (SELECT employee_id FROM contracts), 'YES', 'NO') AS has_worked
FROM travelers t, dates d
WHERE NOT EXISTS (
    FROM contracts c
    WHERE c.employee_id = t.id AND c.date_start <= d.on_date AND coalesce(c.date_end > d.on_date, true)
)
ORDER BY 1, 4 DESC, 2, 3
