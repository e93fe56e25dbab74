SELECT t.lastname, t.firstname, t.login, c.service_name AS service
FROM staff_contracts c
JOIN travelers t ON t.id = c.employee_id AND t.login IS NOT NULL
WHERE c.date_end IS NULL
ORDER BY 1, 2, 3
