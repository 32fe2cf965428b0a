-- Country codes of both ends of cleaned trips, with their names.
WITH c AS ({clean_trips}), codes AS (
    SELECT origin_country AS code_pays FROM c UNION SELECT destination_country FROM c
)
SELECT code_pays, coalesce(CASE code_pays
    WHEN 'AT' THEN 'Autriche' WHEN 'BE' THEN 'Belgique' WHEN 'BG' THEN 'Bulgarie' WHEN 'CH' THEN 'Suisse'
    WHEN 'CZ' THEN 'Tchequie' WHEN 'DE' THEN 'Allemagne' WHEN 'ES' THEN 'Espagne' WHEN 'FI' THEN 'Finlande'
    WHEN 'FR' THEN 'France' WHEN 'GB' THEN 'Royaume-Uni' WHEN 'HR' THEN 'Croatie' WHEN 'HU' THEN 'Hongrie'
    WHEN 'IT' THEN 'Italie' WHEN 'LT' THEN 'Lituanie' WHEN 'LU' THEN 'Luxembourg' WHEN 'MD' THEN 'Moldavie'
    WHEN 'ME' THEN 'Montenegro' WHEN 'NL' THEN 'Pays-Bas' WHEN 'NO' THEN 'Norvege' WHEN 'PL' THEN 'Pologne'
    WHEN 'RO' THEN 'Roumanie' WHEN 'RS' THEN 'Serbie' WHEN 'SE' THEN 'Suede' WHEN 'SI' THEN 'Slovenie'
    WHEN 'SK' THEN 'Slovaquie' WHEN 'TR' THEN 'Turquie' WHEN 'UA' THEN 'Ukraine' WHEN 'UK' THEN 'Royaume-Uni'
    WHEN 'AQ' THEN 'Antarctique' END, code_pays) AS nom_pays
FROM codes
