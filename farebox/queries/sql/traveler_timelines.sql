SELECT t.email, 'sub' AS type, o.name, s.date_subscribed AS start_date,
       CAST(CAST(s.date_subscribed + to_months(o.duration_months) AS DATE) - s.date_subscribed AS BIGINT)
           AS duration_days
FROM subscriptions s
JOIN travelers t ON t.id = s.traveler_id
JOIN offers o ON o.code = s.offer_code
UNION ALL
SELECT t.email, 'ctr', c.service_name, c.date_start, CAST(c.date_end - c.date_start AS BIGINT)
FROM staff_contracts c
JOIN travelers t ON t.id = c.employee_id AND t.login IS NOT NULL
ORDER BY 1, 4
