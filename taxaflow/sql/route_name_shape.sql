SELECT tsn,
       CASE WHEN rank_id < 220 THEN 'uninomial'
            WHEN rank_id >= 220 AND length(unit_name2) >= 2 AND unit_name2 LIKE '(%' AND unit_name2 LIKE '%)' THEN 'parenthesised'
            WHEN rank_id >= 220 AND unit_name2 IS NOT NULL THEN 'plain' END AS shape
FROM taxonomic_units
