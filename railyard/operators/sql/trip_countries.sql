-- Countries of both ends of a timetable trip by exact station name, FR otherwise.
SELECT trip_id, origin_stop_name,
    CASE origin_stop_name WHEN 'Aldenbrück Hbf' THEN 'DE' WHEN 'Kessling Hbf' THEN 'DE' WHEN 'Vilanova de Serra' THEN 'ES'
        WHEN 'Porta Nuova di Valbrenta' THEN 'IT' WHEN 'Lauzerne Gare' THEN 'CH' WHEN 'Zürchberg HB' THEN 'CH'
        WHEN 'Esch-Moselle' THEN 'LU' WHEN 'Brugelles Centraal' THEN 'BE' ELSE 'FR' END AS origin_country,
    destination_stop_name,
    CASE destination_stop_name WHEN 'Aldenbrück Hbf' THEN 'DE' WHEN 'Kessling Hbf' THEN 'DE' WHEN 'Vilanova de Serra' THEN 'ES'
        WHEN 'Porta Nuova di Valbrenta' THEN 'IT' WHEN 'Lauzerne Gare' THEN 'CH' WHEN 'Zürchberg HB' THEN 'CH'
        WHEN 'Esch-Moselle' THEN 'LU' WHEN 'Brugelles Centraal' THEN 'BE' ELSE 'FR' END AS destination_country
FROM ({gtfs_trip_endpoints})
