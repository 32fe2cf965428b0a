-- Quality report of one cleaning run over all exports.
WITH firsts AS (
    SELECT * FROM ({clean_trips_unfiltered})
), counts AS (
    SELECT
        (SELECT count(*) FROM raw_services)::BIGINT AS nb_lignes_lues,
        count(*) FILTER (WHERE trip_id IS NOT NULL AND origin_stop_name IS NOT NULL AND origin_country IS NOT NULL
            AND destination_stop_name IS NOT NULL AND destination_country IS NOT NULL AND departure_time IS NOT NULL
            AND arrival_time IS NOT NULL AND service_type IS NOT NULL)::BIGINT AS nb_lignes_chargees,
        count(*)::BIGINT AS first_copies,
        coalesce(sum((origin_stop_name IS NULL)::INT + (destination_stop_name IS NULL)::INT
            + (departure_time IS NULL)::INT + (arrival_time IS NULL)::INT + (distance_km IS NULL)::INT
            + (total_emission_gco2e IS NULL)::INT), 0)::BIGINT AS nb_valeurs_manquantes
    FROM firsts
)
SELECT nb_lignes_lues, nb_lignes_chargees, nb_lignes_lues - first_copies AS nb_doublons_supprimes,
    nb_valeurs_manquantes, round_even(100.0 * nb_lignes_chargees / nullif(nb_lignes_lues, 0), 2) AS taux_completude_pct
FROM counts
