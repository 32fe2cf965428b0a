-- Cleaned flat trips: trim, keep the first row of each trip id, normalise, drop incomplete rows.
WITH trimmed AS (
    SELECT source_file, line_no,
        trim(trip_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS trip_id,
        COLUMNS(lambda c: c NOT IN ('source_file', 'line_no', 'trip_id'))
    FROM raw_services
), t2 AS (
    SELECT source_file, line_no, trip_id,
        trim(COLUMNS(lambda c: c NOT IN ('source_file', 'line_no', 'trip_id')),
             chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))
    FROM trimmed
), firsts AS (
    SELECT * FROM t2
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file, line_no) = 1
), norm AS (
    SELECT source_file, line_no, trip_id, agency_name, route_name, train_type,
        CASE lower(service_type) WHEN 'jour' THEN 'Jour' WHEN 'nuit' THEN 'Nuit' END AS service_type,
        origin_stop_name, upper(origin_country) AS origin_country, destination_stop_name,
        upper(destination_country) AS destination_country,
        CASE WHEN departure_time LIKE '%:%' AND regexp_full_match(split_part(departure_time, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(departure_time, ':', 2), '[+-]?[0-9]+')
              AND split_part(departure_time, ':', 2)::BIGINT BETWEEN 0 AND 59
             THEN lpad((((split_part(departure_time, ':', 1)::BIGINT % 24) + 24) % 24)::VARCHAR, 2, '0') || ':'
                  || lpad(split_part(departure_time, ':', 2)::BIGINT::VARCHAR, 2, '0') || ':00' END AS departure_time,
        CASE WHEN arrival_time LIKE '%:%' AND regexp_full_match(split_part(arrival_time, ':', 1), '[+-]?[0-9]+')
              AND regexp_full_match(split_part(arrival_time, ':', 2), '[+-]?[0-9]+')
              AND split_part(arrival_time, ':', 2)::BIGINT BETWEEN 0 AND 59
             THEN lpad((((split_part(arrival_time, ':', 1)::BIGINT % 24) + 24) % 24)::VARCHAR, 2, '0') || ':'
                  || lpad(split_part(arrival_time, ':', 2)::BIGINT::VARCHAR, 2, '0') || ':00' END AS arrival_time,
        CASE WHEN regexp_full_match(distance_km, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN distance_km::DOUBLE END AS distance_km,
        CASE WHEN regexp_full_match(duration_h, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN duration_h::DOUBLE END AS duration_h,
        CASE WHEN regexp_full_match(emission_gco2e_pkm, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN emission_gco2e_pkm::DOUBLE END AS emission_gco2e_pkm,
        CASE WHEN regexp_full_match(total_emission_gco2e, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN total_emission_gco2e::DOUBLE END AS total_emission_gco2e,
        CASE WHEN regexp_full_match(frequency_per_week, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN frequency_per_week::DOUBLE END AS frequency_per_week,
        source_dataset,
        CASE WHEN lower(traction) IN ('electrique', 'diesel', 'mixte') THEN lower(traction) END AS traction
    FROM firsts
)
SELECT * FROM norm
WHERE trip_id IS NOT NULL AND origin_stop_name IS NOT NULL AND origin_country IS NOT NULL
  AND destination_stop_name IS NOT NULL AND destination_country IS NOT NULL AND departure_time IS NOT NULL
  AND arrival_time IS NOT NULL AND service_type IS NOT NULL
