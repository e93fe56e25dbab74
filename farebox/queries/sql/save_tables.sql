SELECT 'transport_types' AS table_name, count(*) AS row_count FROM transport_types
UNION ALL SELECT 'fare_zones', count(*) FROM fare_zones
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'line_stops', count(*) FROM line_stops
UNION ALL SELECT 'offers', count(*) FROM offers
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'travelers', count(*) FROM travelers
UNION ALL SELECT 'staff_contracts', count(*) FROM staff_contracts
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'journeys', count(*) FROM journeys
UNION ALL SELECT 'bills', count(*) FROM bills
UNION ALL SELECT 'price_archive', count(*) FROM price_archive
UNION ALL SELECT 'status_archive', count(*) FROM status_archive
