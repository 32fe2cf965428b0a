-- Lines per (route, operator), typed by their first trip.
WITH c AS ({clean_trips}), ops AS (
    SELECT row_number() OVER (ORDER BY f)::BIGINT AS id_operateur, agency_name
    FROM (SELECT agency_name, min((source_file, line_no)) AS f FROM c GROUP BY agency_name)
), lines AS (
    SELECT route_name, agency_name, min((source_file, line_no)) AS f,
        arg_min(train_type, (source_file, line_no)) AS type_train
    FROM c GROUP BY route_name, agency_name
)
SELECT row_number() OVER (ORDER BY l.f)::BIGINT AS id_ligne, l.route_name AS nom_ligne, l.type_train, o.id_operateur
FROM lines l LEFT JOIN ops o ON l.agency_name IS NOT DISTINCT FROM o.agency_name
