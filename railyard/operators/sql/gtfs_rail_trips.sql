-- Timetable trips on rail routes of known agencies, with one operator name.
SELECT t.line_no, t.trip_id, t.route_id, t.service_id, r.route_long_name, 'SNCF' AS agency_name
FROM feed_trips t JOIN feed_routes r ON t.route_id = r.route_id
WHERE r.route_type = 2 AND r.agency_id IN (SELECT agency_id FROM feed_agency)
