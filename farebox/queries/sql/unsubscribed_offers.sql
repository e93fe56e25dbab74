SELECT name AS offer FROM offers WHERE code NOT IN (SELECT offer_code FROM subscriptions) ORDER BY 1
