SELECT DISTINCT r.seq, s.offer_code, r.email, r.on_date
FROM requests r
JOIN travelers t ON t.email = r.email
JOIN subscriptions s ON s.traveler_id = t.id AND s.status = 'Registered'
JOIN offers o ON o.code = s.offer_code
WHERE r.kind = 'list_subscription'
  AND r.on_date >= s.date_subscribed
  AND r.on_date <= CAST(s.date_subscribed + to_months(o.duration_months) AS DATE)
ORDER BY 1, 2
