-- Night when the last arrival hour is 24 or more.
SELECT trip_id, arrival_hour, CASE WHEN arrival_hour >= 24 THEN 'Nuit' WHEN arrival_hour < 24 THEN 'Jour' END AS service_type
FROM ({gtfs_trip_endpoints})
