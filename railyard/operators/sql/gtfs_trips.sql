-- Flat origin-destination trips of the timetable feed.
WITH rail AS (
    SELECT t.line_no, t.trip_id, t.service_id, r.route_long_name
    FROM feed_trips t JOIN feed_routes r ON t.route_id = r.route_id
    WHERE r.route_type = 2 AND r.agency_id IN (SELECT agency_id FROM feed_agency)
), calls AS (
    SELECT st.trip_id, st.stop_sequence AS seq, s.stop_name, s.stop_lat, s.stop_lon, st.arrival_time, st.departure_time
    FROM feed_stop_times st JOIN feed_stops s ON st.stop_id = s.stop_id
    WHERE st.trip_id IN (SELECT trip_id FROM rail)
), ends AS (
    SELECT trip_id,
        arg_min(stop_name, CASE WHEN stop_name IS NOT NULL THEN seq END) AS o_name,
        arg_min(stop_lat, CASE WHEN stop_lat IS NOT NULL THEN seq END) AS o_lat,
        arg_min(stop_lon, CASE WHEN stop_lon IS NOT NULL THEN seq END) AS o_lon,
        arg_min(departure_time, CASE WHEN departure_time IS NOT NULL THEN seq END) AS dep,
        arg_max(stop_name, CASE WHEN stop_name IS NOT NULL THEN seq END) AS d_name,
        arg_max(stop_lat, CASE WHEN stop_lat IS NOT NULL THEN seq END) AS d_lat,
        arg_max(stop_lon, CASE WHEN stop_lon IS NOT NULL THEN seq END) AS d_lon,
        arg_max(arrival_time, CASE WHEN arrival_time IS NOT NULL THEN seq END) AS arr
    FROM calls GROUP BY trip_id
), ok AS (
    SELECT * FROM ends WHERE o_name <> d_name
), added AS (
    SELECT service_id, try_strptime(date, '%Y%m%d')::DATE AS d
    FROM feed_calendar_dates WHERE exception_type = 1 AND regexp_full_match(date, '[0-9]{8}')
), freq AS (
    SELECT service_id,
        least(7, round_even(count(*) / greatest(1.0, date_diff('day', min(d), max(d)) / 7.0), 0))::DOUBLE AS f
    FROM added WHERE d IS NOT NULL GROUP BY service_id
), parts AS (
    SELECT r.line_no, r.trip_id, r.route_long_name, ok.*, coalesce(freq.f, 1.0) AS frequency_per_week,
        CASE WHEN regexp_full_match(split_part(ok.arr, ':', 1), '[+-]?[0-9]+')
             THEN split_part(ok.arr, ':', 1)::BIGINT END AS arr_hour,
        CASE WHEN ok.dep LIKE '%:%' AND regexp_full_match(split_part(ok.dep, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(ok.dep, ':', 2), '[+-]?[0-9]+')
             THEN split_part(ok.dep, ':', 1)::BIGINT * 60 + split_part(ok.dep, ':', 2)::BIGINT END AS dep_min,
        CASE WHEN ok.arr LIKE '%:%' AND regexp_full_match(split_part(ok.arr, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(ok.arr, ':', 2), '[+-]?[0-9]+')
             THEN split_part(ok.arr, ':', 1)::BIGINT * 60 + split_part(ok.arr, ':', 2)::BIGINT END AS arr_min,
        coalesce(list_filter(string_split(r.trip_id, ':'), lambda x: regexp_full_match(x, '\p{Lu}{2,3}'))[1], 'TRN') AS brand
    FROM rail r JOIN ok ON r.trip_id = ok.trip_id LEFT JOIN freq ON r.service_id = freq.service_id
), typed AS (
    SELECT *,
        CASE brand WHEN 'TER' THEN 'Regional' WHEN 'OUI' THEN 'TGV inOui' WHEN 'OGO' THEN 'OuiGo'
            WHEN 'CTE' THEN 'Corail Intercites' WHEN 'IC' THEN 'Intercites' WHEN 'ICN' THEN 'Intercites de nuit'
            WHEN 'ICE' THEN 'ICE (international)' WHEN 'LYR' THEN 'TGV Lyria (international)'
            WHEN 'CRE' THEN 'Autre' WHEN 'TT' THEN 'Autre' WHEN 'TRN' THEN 'Train' WHEN 'NAV' THEN 'Navette' END AS train_type,
        round_even(2 * 6371.0 * asin(sqrt((CASE WHEN (
            pow(sin(radians(d_lat - o_lat) / 2), 2)
            + cos(radians(o_lat)) * cos(radians(d_lat)) * pow(sin(radians(d_lon - o_lon) / 2), 2)) > 1 THEN 1.0 ELSE (
            pow(sin(radians(d_lat - o_lat) / 2), 2)
            + cos(radians(o_lat)) * cos(radians(d_lat)) * pow(sin(radians(d_lon - o_lon) / 2), 2)) END))), 1) AS distance_km
    FROM parts
), factored AS (
    SELECT *, CASE WHEN train_type IN ('Regional', 'Autre', 'Train', 'Navette') THEN 34.0
                   WHEN train_type IS NOT NULL THEN 4.0 END AS factor
    FROM typed
)
SELECT line_no, trip_id, 'SNCF' AS agency_name, route_long_name AS route_name, train_type,
    CASE WHEN arr_hour >= 24 THEN 'Nuit' WHEN arr_hour < 24 THEN 'Jour' END AS service_type,
    o_name AS origin_stop_name,
    CASE o_name WHEN 'Aldenbrück Hbf' THEN 'DE' WHEN 'Kessling Hbf' THEN 'DE' WHEN 'Vilanova de Serra' THEN 'ES'
        WHEN 'Porta Nuova di Valbrenta' THEN 'IT' WHEN 'Lauzerne Gare' THEN 'CH' WHEN 'Zürchberg HB' THEN 'CH'
        WHEN 'Esch-Moselle' THEN 'LU' WHEN 'Brugelles Centraal' THEN 'BE' ELSE 'FR' END AS origin_country,
    d_name AS destination_stop_name,
    CASE d_name WHEN 'Aldenbrück Hbf' THEN 'DE' WHEN 'Kessling Hbf' THEN 'DE' WHEN 'Vilanova de Serra' THEN 'ES'
        WHEN 'Porta Nuova di Valbrenta' THEN 'IT' WHEN 'Lauzerne Gare' THEN 'CH' WHEN 'Zürchberg HB' THEN 'CH'
        WHEN 'Esch-Moselle' THEN 'LU' WHEN 'Brugelles Centraal' THEN 'BE' ELSE 'FR' END AS destination_country,
    substr(dep, 1, 5) AS departure_time, substr(arr, 1, 5) AS arrival_time, distance_km,
    round_even((arr_min - dep_min) / 60.0, 2) AS duration_h, factor AS emission_gco2e_pkm,
    round_even(distance_km * factor, 2) AS total_emission_gco2e, frequency_per_week,
    'SNCF GTFS (transport.data.gouv.fr)' AS source_dataset, NULL::VARCHAR AS traction
FROM factored
