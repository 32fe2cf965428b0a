-- Emission factor and total emission of each timetable trip.
SELECT line_no, train_type, distance_km, emission_gco2e_pkm, total_emission_gco2e FROM ({gtfs_trips})
