WITH pooled (table_name, key_name, key_value, is_stored) AS (
    SELECT 'transport_types', 'code', code::VARCHAR, true
        FROM transport_types
    UNION ALL SELECT 'transport_types', 'code', type_code::VARCHAR, false
        FROM requests WHERE kind = 'add_transport_type'
    UNION ALL SELECT 'transport_types', 'name', name::VARCHAR, true
        FROM transport_types
    UNION ALL SELECT 'transport_types', 'name', name::VARCHAR, false
        FROM requests WHERE kind = 'add_transport_type'
    UNION ALL SELECT 'fare_zones', 'name', name::VARCHAR, true
        FROM fare_zones
    UNION ALL SELECT 'fare_zones', 'name', name::VARCHAR, false
        FROM requests WHERE kind = 'add_zone'
    UNION ALL SELECT 'stations', 'id', id::VARCHAR, true
        FROM stations
    UNION ALL SELECT 'stations', 'id', station_id::VARCHAR, false
        FROM requests WHERE kind = 'add_station'
    UNION ALL SELECT 'line_stops', 'line_code+station_id', line_code || '|' || station_id, true
        FROM line_stops
    UNION ALL SELECT 'line_stops', 'line_code+station_id', line_code || '|' || station_id, false
        FROM requests WHERE kind = 'add_station_to_line'
    UNION ALL SELECT 'line_stops', 'line_code+stop_position', line_code || '|' || stop_position, true
        FROM line_stops
    UNION ALL SELECT 'line_stops', 'line_code+stop_position', line_code || '|' || stop_position, false
        FROM requests WHERE kind = 'add_station_to_line'
    UNION ALL SELECT 'offers', 'code', code::VARCHAR, true
        FROM offers
    UNION ALL SELECT 'offers', 'code', offer_code::VARCHAR, false
        FROM requests WHERE kind = 'add_offer'
    UNION ALL SELECT 'services', 'name', name::VARCHAR, true
        FROM services
    UNION ALL SELECT 'services', 'name', service_name::VARCHAR, false
        FROM requests WHERE kind = 'add_service'
    UNION ALL SELECT 'travelers', 'email', email::VARCHAR, true
        FROM travelers
    UNION ALL SELECT 'travelers', 'email', email::VARCHAR, false
        FROM requests WHERE kind = 'add_person'
    UNION ALL SELECT 'travelers', 'login', login::VARCHAR, true
        FROM travelers
    UNION ALL SELECT 'bills', 'traveler_id+bill_year+bill_month', traveler_id || '|' || bill_year || '|' || bill_month, true
        FROM bills
    UNION ALL SELECT 'fare_zones', 'id', id::VARCHAR, true
        FROM fare_zones
    UNION ALL SELECT 'services', 'id', id::VARCHAR, true
        FROM services
    UNION ALL SELECT 'travelers', 'id', id::VARCHAR, true
        FROM travelers
    UNION ALL SELECT 'staff_contracts', 'id', id::VARCHAR, true
        FROM staff_contracts
    UNION ALL SELECT 'subscriptions', 'id', id::VARCHAR, true
        FROM subscriptions
    UNION ALL SELECT 'journeys', 'id', id::VARCHAR, true
        FROM journeys
    UNION ALL SELECT 'bills', 'id', id::VARCHAR, true
        FROM bills
)
SELECT table_name, key_name, key_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS requested_rows
FROM pooled
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
