SELECT t.email, s.station
FROM travelers t
JOIN (SELECT DISTINCT town, lower(name) AS station FROM stations) s USING (town)
