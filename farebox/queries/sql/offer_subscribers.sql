SELECT DISTINCT s.offer_code, t.lastname || ' ' || t.firstname AS subscriber
FROM subscriptions s
JOIN travelers t ON t.id = s.traveler_id
ORDER BY 1, 2
