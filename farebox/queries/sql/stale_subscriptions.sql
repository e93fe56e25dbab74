SELECT t.lastname, t.firstname, o.name AS subscription, s.status
FROM subscriptions s
JOIN travelers t ON t.id = s.traveler_id
JOIN offers o ON o.code = s.offer_code
WHERE s.status IN ('Pending', 'Incomplete') AND s.date_subscribed <= DATE '2023-03-01'
ORDER BY 1, 2, 3
