-- Operator name of each night trip, or its raw agency id when no agency matches.
SELECT t.trip_key, t.agency_id, CASE WHEN a.agency_key IS NOT NULL THEN a.agency_name ELSE t.agency_id END AS agency_name
FROM night_trips t LEFT JOIN night_agencies a ON t.agency_id = a.agency_key
