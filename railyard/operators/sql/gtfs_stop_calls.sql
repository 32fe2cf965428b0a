-- Stop times of rail trips with stop name and coordinates.
SELECT st.trip_id, st.stop_sequence, st.stop_id, s.stop_name, s.stop_lat, s.stop_lon, st.arrival_time, st.departure_time
FROM feed_stop_times st JOIN feed_stops s ON st.stop_id = s.stop_id
WHERE st.trip_id IN (SELECT trip_id FROM ({gtfs_rail_trips}))
