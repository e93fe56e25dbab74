WITH findings (table_name, column_name, row_key, missing_value) AS (
    SELECT 'stations', 'type_code', id::VARCHAR, type_code::VARCHAR FROM stations
        WHERE type_code NOT IN (SELECT code FROM transport_types)
    UNION SELECT 'line_stops', 'type_code', line_code::VARCHAR, type_code::VARCHAR FROM line_stops
        WHERE type_code NOT IN (SELECT code FROM transport_types)
    UNION SELECT 'stations', 'zone_id', id::VARCHAR, zone_id::VARCHAR FROM stations
        WHERE zone_id NOT IN (SELECT id FROM fare_zones)
    UNION SELECT 'offers', 'zone_from', code::VARCHAR, zone_from::VARCHAR FROM offers
        WHERE zone_from NOT IN (SELECT id FROM fare_zones)
    UNION SELECT 'offers', 'zone_to', code::VARCHAR, zone_to::VARCHAR FROM offers
        WHERE zone_to NOT IN (SELECT id FROM fare_zones)
    UNION SELECT 'line_stops', 'station_id', line_code::VARCHAR, station_id::VARCHAR FROM line_stops
        WHERE station_id NOT IN (SELECT id FROM stations)
    UNION SELECT 'journeys', 'start_station', id::VARCHAR, start_station::VARCHAR FROM journeys
        WHERE start_station NOT IN (SELECT id FROM stations)
    UNION SELECT 'journeys', 'end_station', id::VARCHAR, end_station::VARCHAR FROM journeys
        WHERE end_station NOT IN (SELECT id FROM stations)
    UNION SELECT 'journeys', 'traveler_id', id::VARCHAR, traveler_id::VARCHAR FROM journeys
        WHERE traveler_id NOT IN (SELECT id FROM travelers)
    UNION SELECT 'subscriptions', 'traveler_id', id::VARCHAR, traveler_id::VARCHAR FROM subscriptions
        WHERE traveler_id NOT IN (SELECT id FROM travelers)
    UNION SELECT 'bills', 'traveler_id', id::VARCHAR, traveler_id::VARCHAR FROM bills
        WHERE traveler_id NOT IN (SELECT id FROM travelers)
    UNION SELECT 'staff_contracts', 'employee_id', id::VARCHAR, employee_id::VARCHAR FROM staff_contracts
        WHERE employee_id NOT IN (SELECT id FROM travelers WHERE login IS NOT NULL)
    UNION SELECT 'subscriptions', 'offer_code', id::VARCHAR, offer_code::VARCHAR FROM subscriptions
        WHERE offer_code NOT IN (SELECT code FROM offers)
)
FROM findings WHERE missing_value IS NOT NULL
