-- Flat trips of the night-train records.
WITH t AS (
    SELECT *, substr(origin_departure_time, 12, 5) AS dep, substr(destination_arrival_time, 12, 5) AS arr
    FROM night_trips
), s AS (
    SELECT * FROM t
    WHERE coalesce(origin_departure_time, '') <> '' AND coalesce(destination_arrival_time, '') <> ''
      AND dep <> '' AND arr <> ''
), m AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(dep, ':', 1), '[+-]?[0-9]+') AND regexp_full_match(split_part(dep, ':', 2), '[+-]?[0-9]+')
             THEN split_part(dep, ':', 1)::BIGINT * 60 + split_part(dep, ':', 2)::BIGINT END AS dm,
        CASE WHEN regexp_full_match(split_part(arr, ':', 1), '[+-]?[0-9]+') AND regexp_full_match(split_part(arr, ':', 2), '[+-]?[0-9]+')
             THEN split_part(arr, ':', 1)::BIGINT * 60 + split_part(arr, ':', 2)::BIGINT END AS am,
        lower(service_id) AS sv
    FROM s
), j AS (
    SELECT m.*, o.stop_country AS oc, d.stop_country AS dc,
        CASE WHEN regexp_full_match(o.stop_lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN o.stop_lat::DOUBLE END AS olat,
        CASE WHEN regexp_full_match(o.stop_lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN o.stop_lon::DOUBLE END AS olon,
        CASE WHEN regexp_full_match(d.stop_lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN d.stop_lat::DOUBLE END AS dlat,
        CASE WHEN regexp_full_match(d.stop_lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN d.stop_lon::DOUBLE END AS dlon,
        a.agency_key, a.agency_name AS aname
    FROM m
    JOIN night_stops o ON m.trip_origin = o.stop_key
    JOIN night_stops d ON m.trip_headsign = d.stop_key
    LEFT JOIN night_agencies a ON m.agency_id = a.agency_key
    WHERE m.is_active = 'Y' AND coalesce(m.trip_origin, '') <> '' AND coalesce(m.trip_headsign, '') <> ''
), f AS (
    SELECT *,
        round_even(2 * 6371.0 * asin(sqrt((CASE WHEN ( pow(sin(radians(dlat - olat) / 2), 2)
            + cos(radians(olat)) * cos(radians(dlat)) * pow(sin(radians(dlon - olon) / 2), 2)) > 1 THEN 1.0 ELSE ( pow(sin(radians(dlat - olat) / 2), 2)
            + cos(radians(olat)) * cos(radians(dlat)) * pow(sin(radians(dlon - olon) / 2), 2)) END))), 1) AS dist,
        (CASE WHEN sv LIKE '%mon%' THEN 1 ELSE 0 END + CASE WHEN sv LIKE '%tue%' THEN 1 ELSE 0 END
         + CASE WHEN sv LIKE '%wed%' THEN 1 ELSE 0 END + CASE WHEN sv LIKE '%thu%' THEN 1 ELSE 0 END
         + CASE WHEN sv LIKE '%fri%' THEN 1 ELSE 0 END + CASE WHEN sv LIKE '%sat%' THEN 1 ELSE 0 END
         + CASE WHEN sv LIKE '%sun%' THEN 1 ELSE 0 END) AS days,
        (SELECT count(*) FROM unnest(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun']) AS u(tok)
         WHERE contains(substr(sv, strpos(sv, 'except') + 6), tok)) AS except_days
    FROM j
)
SELECT record_pos, 'BOT_' || trip_key AS trip_id,
    CASE WHEN agency_key IS NOT NULL THEN aname ELSE agency_id END AS agency_name,
    trip_origin || ' - ' || trip_headsign AS route_name, 'Train de nuit international' AS train_type,
    'Nuit' AS service_type, trip_origin AS origin_stop_name, oc AS origin_country,
    trip_headsign AS destination_stop_name, dc AS destination_country, dep AS departure_time, arr AS arrival_time,
    dist AS distance_km,
    round_even(CASE WHEN am <= dm THEN (am - dm) / 60.0 + 24 ELSE (am - dm) / 60.0 END, 2) AS duration_h,
    4.0 AS emission_gco2e_pkm, round_even(dist * 4.0, 2) AS total_emission_gco2e,
    CASE WHEN coalesce(service_id, '') = '' THEN NULL
         WHEN contains(sv, 'daily') AND contains(sv, 'except') THEN greatest(7 - except_days, 1)::DOUBLE
         WHEN contains(sv, 'daily') THEN 7.0
         WHEN contains(sv, 'every 2nd day') THEN 3.5
         WHEN regexp_matches(sv, '([0-9]+)\s*-\s*([0-9]+)\s*times per week')
             THEN (regexp_extract(sv, '([0-9]+)\s*-\s*([0-9]+)\s*times per week', 1)::DOUBLE
                   + regexp_extract(sv, '([0-9]+)\s*-\s*([0-9]+)\s*times per week', 2)::DOUBLE) / 2
         WHEN days > 0 THEN days::DOUBLE END AS frequency_per_week,
    'Back-on-Track Open Night Train Database' AS source_dataset, NULL::VARCHAR AS traction
FROM f
