-- Services per operator over a star written by the load job (tables desserte, ligne, operateur).
SELECT o.nom_operateur, count(*)::BIGINT AS nb_dessertes
FROM desserte d JOIN ligne l ON d.id_ligne = l.id_ligne JOIN operateur o ON l.id_operateur = o.id_operateur
GROUP BY o.nom_operateur
ORDER BY nb_dessertes DESC, o.nom_operateur
