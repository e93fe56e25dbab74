WITH rules (kind, column_name, width) AS (
    VALUES
        ('add_person', 'firstname', 32),
        ('add_person', 'lastname', 32),
        ('add_person', 'email', 128),
        ('add_person', 'phone', 10),
        ('add_person', 'address', NULL),
        ('add_person', 'town', 32),
        ('add_person', 'zipcode', 5),
        ('add_journey', 'start_time', NULL),
        ('add_journey', 'end_time', NULL),
        ('add_journey', 'start_station', NULL),
        ('add_journey', 'end_station', NULL),
        ('add_subscription', 'offer_code', 5),
        ('add_subscription', 'on_date', NULL),
        ('add_contract', 'service_name', 32),
        ('add_contract', 'on_date', NULL),
        ('add_station', 'station_id', NULL),
        ('add_station', 'name', 64),
        ('add_station', 'town', 32),
        ('add_station', 'zone_id', NULL),
        ('add_station', 'type_code', 3),
        ('add_offer', 'offer_code', 5),
        ('add_offer', 'name', 32),
        ('add_offer', 'price', NULL),
        ('add_offer', 'duration_months', NULL),
        ('add_offer', 'zone_from', NULL),
        ('add_offer', 'zone_to', NULL)
),
sent AS (
    FROM (SELECT seq, kind, CAST(COLUMNS(* EXCLUDE (seq, kind)) AS VARCHAR) FROM requests)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (seq, kind))))
)
SELECT seq, column_name, kind, if(content IS NULL, 'missing', 'too_wide') AS violation,
       CAST(length(content) AS INTEGER) AS chars
FROM sent
JOIN rules USING (kind, column_name)
WHERE content IS NULL OR length(rtrim(content, ' ')) > width
