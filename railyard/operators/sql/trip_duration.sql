-- Hours between departure and arrival in service-day minutes.
WITH e AS ({gtfs_trip_endpoints}), m AS (
    SELECT trip_id,
        CASE WHEN departure_time LIKE '%:%' AND regexp_full_match(split_part(departure_time, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(departure_time, ':', 2), '[+-]?[0-9]+')
             THEN split_part(departure_time, ':', 1)::BIGINT * 60 + split_part(departure_time, ':', 2)::BIGINT END AS dm,
        CASE WHEN arrival_time LIKE '%:%' AND regexp_full_match(split_part(arrival_time, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(arrival_time, ':', 2), '[+-]?[0-9]+')
             THEN split_part(arrival_time, ':', 1)::BIGINT * 60 + split_part(arrival_time, ':', 2)::BIGINT END AS am
    FROM e
)
SELECT trip_id, round_even((am - dm) / 60.0, 2) AS duration_h FROM m
