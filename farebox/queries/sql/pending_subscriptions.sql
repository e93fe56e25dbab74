SELECT t.lastname, t.firstname, s.date_subscribed
FROM subscriptions s
JOIN travelers t ON t.id = s.traveler_id
WHERE s.status = 'Pending'
ORDER BY 3
