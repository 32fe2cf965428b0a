-- Rail trips with their endpoints and weekly frequency (1 when the service has no added dates).
SELECT r.line_no, r.trip_id, r.service_id, r.route_long_name, e.origin_stop_name, e.departure_time,
    e.destination_stop_name, e.arrival_time, e.arrival_hour, coalesce(f.frequency_per_week::DOUBLE, 1.0) AS frequency_per_week
FROM ({gtfs_rail_trips}) r JOIN ({gtfs_trip_endpoints}) e ON r.trip_id = e.trip_id
LEFT JOIN ({gtfs_service_frequency}) f ON r.service_id = f.service_id
