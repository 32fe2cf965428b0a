-- Active night trips whose two end stations are known stop keys.
SELECT t.trip_key, t.record_pos, t.trip_origin, o.stop_country AS origin_country, o.stop_lat AS origin_lat,
    o.stop_lon AS origin_lon, t.trip_headsign, d.stop_country AS destination_country,
    d.stop_lat AS destination_lat, d.stop_lon AS destination_lon
FROM night_trips t JOIN night_stops o ON t.trip_origin = o.stop_key JOIN night_stops d ON t.trip_headsign = d.stop_key
WHERE t.is_active = 'Y' AND coalesce(t.trip_origin, '') <> '' AND coalesce(t.trip_headsign, '') <> ''
