-- Brand code and train type of every timetable trip.
WITH b AS (
    SELECT line_no, trip_id,
        coalesce(list_filter(string_split(trip_id, ':'), lambda x: regexp_full_match(x, '\p{Lu}{2,3}'))[1], 'TRN') AS brand
    FROM feed_trips
)
SELECT line_no, trip_id, brand,
    CASE brand WHEN 'TER' THEN 'Regional' WHEN 'OUI' THEN 'TGV inOui' WHEN 'OGO' THEN 'OuiGo'
        WHEN 'CTE' THEN 'Corail Intercites' WHEN 'IC' THEN 'Intercites' WHEN 'ICN' THEN 'Intercites de nuit'
        WHEN 'ICE' THEN 'ICE (international)' WHEN 'LYR' THEN 'TGV Lyria (international)'
        WHEN 'CRE' THEN 'Autre' WHEN 'TT' THEN 'Autre' WHEN 'TRN' THEN 'Train' WHEN 'NAV' THEN 'Navette' END AS train_type
FROM b
