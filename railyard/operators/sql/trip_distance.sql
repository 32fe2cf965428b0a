-- Great-circle kilometres between a trip's two end stations.
WITH e AS ({gtfs_trip_endpoints}), a AS (
    SELECT trip_id, pow(sin(radians(destination_lat - origin_lat) / 2), 2)
        + cos(radians(origin_lat)) * cos(radians(destination_lat)) * pow(sin(radians(destination_lon - origin_lon) / 2), 2) AS h
    FROM e
)
SELECT trip_id, round_even(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)), 1) AS distance_km FROM a
