SELECT name AS station FROM stations WHERE lower(town) = 'villejuif' ORDER BY station
