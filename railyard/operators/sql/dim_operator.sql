-- Operators numbered by first appearance in cleaned trips.
WITH c AS ({clean_trips})
SELECT row_number() OVER (ORDER BY first_file, first_line)::BIGINT AS id_operateur, agency_name AS nom_operateur
FROM (SELECT agency_name, arg_min(source_file, (source_file, line_no)) AS first_file,
             arg_min(line_no, (source_file, line_no)) AS first_line FROM c GROUP BY agency_name)
