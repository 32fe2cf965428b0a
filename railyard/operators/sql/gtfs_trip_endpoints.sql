-- First and last call of each rail trip; trips whose end names are equal are dropped.
WITH calls AS ({gtfs_stop_calls}), ends AS (
    SELECT trip_id,
        arg_min(stop_name, CASE WHEN stop_name IS NOT NULL THEN stop_sequence END) AS origin_stop_name,
        arg_min(stop_lat, CASE WHEN stop_lat IS NOT NULL THEN stop_sequence END) AS origin_lat,
        arg_min(stop_lon, CASE WHEN stop_lon IS NOT NULL THEN stop_sequence END) AS origin_lon,
        arg_min(departure_time, CASE WHEN departure_time IS NOT NULL THEN stop_sequence END) AS departure_time,
        arg_max(stop_name, CASE WHEN stop_name IS NOT NULL THEN stop_sequence END) AS destination_stop_name,
        arg_max(stop_lat, CASE WHEN stop_lat IS NOT NULL THEN stop_sequence END) AS destination_lat,
        arg_max(stop_lon, CASE WHEN stop_lon IS NOT NULL THEN stop_sequence END) AS destination_lon,
        arg_max(arrival_time, CASE WHEN arrival_time IS NOT NULL THEN stop_sequence END) AS arrival_time
    FROM calls GROUP BY trip_id
)
SELECT *, CASE WHEN regexp_full_match(split_part(arrival_time, ':', 1), '[+-]?[0-9]+')
               THEN split_part(arrival_time, ':', 1)::INTEGER END AS arrival_hour
FROM ends WHERE origin_stop_name <> destination_stop_name
