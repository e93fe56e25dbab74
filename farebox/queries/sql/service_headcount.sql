SELECT v.name AS service, (
    SELECT count(*)
    FROM staff_contracts c
    JOIN travelers t ON t.id = c.employee_id AND t.login IS NOT NULL
    WHERE c.date_end IS NULL AND c.service_name = v.name
) AS nb
FROM services v
ORDER BY 1
