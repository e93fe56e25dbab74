WITH modes AS MATERIALIZED (
    SELECT code, coalesce(fault, CASE WHEN code > min(code) OVER (PARTITION BY name, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT *, CASE WHEN length(rtrim(code, ' ')) > 3 OR length(rtrim(name, ' ')) > 32 THEN 'too_wide'
                         WHEN capacity <= 0 OR avg_interval <= 0 THEN 'check' END AS fault
          FROM transport_types)
),
zones AS MATERIALIZED (
    SELECT id, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY name, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT *, CASE WHEN length(rtrim(name, ' ')) > 32 THEN 'too_wide'
                         WHEN price <= 0 THEN 'check' END AS fault
          FROM fare_zones)
),
units AS (
    SELECT id, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY name, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT *, CASE WHEN length(rtrim(name, ' ')) > 32 THEN 'too_wide'
                         WHEN discount NOT BETWEEN 0 AND 100 THEN 'check' END AS fault
          FROM services)
),
people AS MATERIALIZED (
    SELECT id, login, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY email, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT *, CASE WHEN length(rtrim(firstname, ' ')) > 32 OR length(rtrim(lastname, ' ')) > 32
                           OR length(rtrim(email, ' ')) > 128 OR length(rtrim(phone, ' ')) > 10
                           OR length(rtrim(town, ' ')) > 32 OR length(rtrim(zipcode, ' ')) > 5
                         THEN 'too_wide' END AS fault
          FROM travelers)
),
kept_modes AS (SELECT code FROM modes WHERE verdict IS NULL),
kept_zones AS (SELECT id FROM zones WHERE verdict IS NULL),
kept_people AS (SELECT id FROM people WHERE verdict IS NULL),
routes AS MATERIALIZED (
    SELECT line_code, type_code,
           coalesce(fault, CASE WHEN type_code > min(type_code) OVER (PARTITION BY line_code, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT DISTINCT line_code, type_code,
                 CASE WHEN length(rtrim(line_code, ' ')) > 3 OR length(rtrim(type_code, ' ')) > 3 THEN 'too_wide'
                      WHEN type_code NOT IN (FROM kept_modes) THEN 'orphan' END AS fault
          FROM line_stops)
),
places AS MATERIALIZED (
    SELECT id, CASE WHEN length(rtrim(name, ' ')) > 64 OR length(rtrim(town, ' ')) > 32
                      OR length(rtrim(type_code, ' ')) > 3 THEN 'too_wide'
                    WHEN type_code NOT IN (FROM kept_modes) OR zone_id NOT IN (FROM kept_zones) THEN 'orphan' END AS verdict
    FROM stations
),
passes AS MATERIALIZED (
    SELECT code, CASE WHEN length(rtrim(code, ' ')) > 5 OR length(rtrim(name, ' ')) > 32 THEN 'too_wide'
                      WHEN price <= 0 OR duration_months <= 0 OR zone_to < zone_from THEN 'check'
                      WHEN zone_from NOT IN (FROM kept_zones) OR zone_to NOT IN (FROM kept_zones) THEN 'orphan' END AS verdict
    FROM offers
),
staff AS MATERIALIZED (
    SELECT id, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY login, fault) THEN 'duplicate' END) AS verdict
    FROM (SELECT id, login, CASE WHEN length(rtrim(login, ' ')) > 8 THEN 'too_wide'
                                 WHEN verdict IS NOT NULL THEN 'orphan' END AS fault
          FROM people WHERE login IS NOT NULL)
),
kept_places AS (SELECT id FROM places WHERE verdict IS NULL),
judged (table_name, row_key, verdict) AS (
    SELECT 'transport_type', code, verdict FROM modes
    UNION ALL SELECT 'zone', id::VARCHAR, verdict FROM zones
    UNION ALL SELECT 'service', id::VARCHAR, verdict FROM units
    UNION ALL SELECT 'traveler', id::VARCHAR, verdict FROM people
    UNION ALL SELECT 'line', line_code || '|' || type_code, verdict FROM routes
    UNION ALL SELECT 'station', id::VARCHAR, verdict FROM places
    UNION ALL SELECT 'offer', code, verdict FROM passes
    UNION ALL SELECT 'employee', id::VARCHAR, verdict FROM staff
    UNION ALL
    SELECT 'station_line', concat(line_code, '|', station_id, '|', stop_position),
           coalesce(fault, CASE WHEN stop_position > min(stop_position) OVER (PARTITION BY line_code, station_id, fault) THEN 'duplicate' END)
    FROM (SELECT *, CASE WHEN stop_position IS NULL THEN 'missing'
                         WHEN length(rtrim(line_code, ' ')) > 3 OR length(rtrim(type_code, ' ')) > 3 THEN 'too_wide'
                         WHEN verdict IS NOT NULL OR station_id NOT IN (FROM kept_places) THEN 'orphan' END AS fault
          FROM line_stops JOIN routes USING (line_code, type_code) WHERE station_id IS NOT NULL)
    UNION ALL
    SELECT 'subscription', id::VARCHAR,
           CASE WHEN length(rtrim(offer_code, ' ')) > 5 OR length(rtrim(status, ' ')) > 32 THEN 'too_wide'
                WHEN status NOT IN ('Registered', 'Pending', 'Incomplete') THEN 'check'
                WHEN traveler_id NOT IN (FROM kept_people)
                  OR offer_code NOT IN (SELECT code FROM passes WHERE verdict IS NULL) THEN 'orphan' END
    FROM subscriptions
    UNION ALL
    SELECT 'contract', id::VARCHAR,
           CASE WHEN length(rtrim(service_name, ' ')) > 32 THEN 'too_wide'
                WHEN date_end <= date_start THEN 'check'
                WHEN employee_id NOT IN (SELECT id FROM staff WHERE verdict IS NULL) THEN 'orphan' END
    FROM staff_contracts
    UNION ALL
    SELECT 'billing', id::VARCHAR,
           coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY traveler_id, bill_year, bill_month, fault) THEN 'duplicate' END)
    FROM (SELECT *, CASE WHEN bill_month NOT BETWEEN 1 AND 12 OR amount < 0 OR discount_applied NOT BETWEEN 0 AND 100 THEN 'check'
                         WHEN traveler_id NOT IN (FROM kept_people) THEN 'orphan' END AS fault
          FROM bills)
    UNION ALL
    SELECT DISTINCT 'journey', id::VARCHAR,
           CASE WHEN end_time IS NULL OR end_station IS NULL THEN 'missing'
                WHEN end_time <= start_time OR end_time > start_time + INTERVAL 24 HOURS THEN 'check'
                WHEN traveler_id NOT IN (FROM kept_people) OR start_station NOT IN (FROM kept_places)
                  OR end_station NOT IN (FROM kept_places) THEN 'orphan' END
    FROM journeys
)
SELECT * FROM judged WHERE verdict IS NOT NULL
