-- Stations numbered with every origin before destination-only stations.
WITH c AS ({clean_trips}), ends AS (
    SELECT origin_stop_name AS nom_gare, origin_country AS code_pays, 0 AS side, source_file, line_no FROM c
    UNION ALL
    SELECT destination_stop_name, destination_country, 1, source_file, line_no FROM c
), firsts AS (
    SELECT nom_gare, code_pays, min((side, source_file, line_no)) AS f FROM ends GROUP BY nom_gare, code_pays
)
SELECT row_number() OVER (ORDER BY f)::BIGINT AS id_gare, nom_gare, code_pays,
    NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM firsts
