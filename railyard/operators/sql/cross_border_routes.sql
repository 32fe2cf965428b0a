-- First twenty distinct routes of the timetable extract that end outside France.
SELECT min(line_no) AS first_line_no, route_name, destination_stop_name, destination_country
FROM ({gtfs_trips}) WHERE destination_country <> 'FR'
GROUP BY route_name, destination_stop_name, destination_country
ORDER BY first_line_no LIMIT 20
