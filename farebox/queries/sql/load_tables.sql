SELECT 'transport_type' AS table_name, count(*) AS row_count FROM transport_types
UNION ALL SELECT 'zone', count(*) FROM fare_zones
UNION ALL SELECT 'line', count(*) FROM (SELECT DISTINCT line_code, type_code FROM line_stops)
UNION ALL SELECT 'station', count(*) FROM stations
UNION ALL SELECT 'station_line', count(*) FROM line_stops WHERE station_id IS NOT NULL
UNION ALL SELECT 'traveler', count(*) FROM travelers
UNION ALL SELECT 'employee', count(*) FROM travelers WHERE login IS NOT NULL
UNION ALL SELECT 'contract', count(*) FROM staff_contracts
UNION ALL SELECT 'journey', count(*) FROM (SELECT DISTINCT * FROM journeys)
UNION ALL SELECT 'offer', count(*) FROM offers
UNION ALL SELECT 'subscription', count(*) FROM subscriptions
UNION ALL SELECT 'billing', count(*) FROM bills
UNION ALL SELECT 'service', count(*) FROM services
UNION ALL SELECT 'offer_price_history', 0
UNION ALL SELECT 'subscription_status_history', 0
