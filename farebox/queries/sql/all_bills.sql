SELECT t.lastname, t.firstname, b.id AS bill_number, b.amount AS bill_amount
FROM bills b
JOIN travelers t ON t.id = b.traveler_id
ORDER BY 3
