-- HH:MM cut from the ISO times and durations that wrap past midnight.
WITH t AS (
    SELECT trip_key, origin_departure_time AS od, destination_arrival_time AS da,
        substr(origin_departure_time, 12, 5) AS dep, substr(destination_arrival_time, 12, 5) AS arr
    FROM night_trips
), m AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(dep, ':', 1), '[+-]?[0-9]+') AND regexp_full_match(split_part(dep, ':', 2), '[+-]?[0-9]+')
             THEN split_part(dep, ':', 1)::BIGINT * 60 + split_part(dep, ':', 2)::BIGINT END AS dm,
        CASE WHEN regexp_full_match(split_part(arr, ':', 1), '[+-]?[0-9]+') AND regexp_full_match(split_part(arr, ':', 2), '[+-]?[0-9]+')
             THEN split_part(arr, ':', 1)::BIGINT * 60 + split_part(arr, ':', 2)::BIGINT END AS am
    FROM t
    WHERE coalesce(od, '') <> '' AND coalesce(da, '') <> '' AND dep <> '' AND arr <> ''
)
SELECT trip_key, dep AS departure_time, arr AS arrival_time,
    round_even(CASE WHEN am <= dm THEN (am - dm) / 60.0 + 24 ELSE (am - dm) / 60.0 END, 2) AS duration_h
FROM m
