SELECT lastname || ' ' || firstname AS "user", offer
FROM (
    SELECT DISTINCT t.lastname, t.firstname, o.name AS offer
    FROM subscriptions s
    JOIN travelers t ON t.id = s.traveler_id
    JOIN offers o ON o.code = s.offer_code
)
ORDER BY 2, 1
