WITH shaped AS (
    SELECT *,
           CASE WHEN rank_id < 220 THEN 'uninomial'
                WHEN rank_id >= 220 AND length(unit_name2) >= 2 AND unit_name2 LIKE '(%' AND unit_name2 LIKE '%)' THEN 'parenthesised'
                WHEN rank_id >= 220 AND unit_name2 IS NOT NULL THEN 'plain' END AS shape
    FROM taxonomic_units)
SELECT tsn, shape,
       CASE WHEN shape = 'uninomial' THEN complete_name END AS uninomial,
       CASE WHEN shape <> 'uninomial' THEN unit_name1 END AS genus,
       CASE WHEN shape = 'parenthesised' THEN regexp_replace(unit_name2, '(?s)\((.+)\)', '\1') END AS infragenericEpithet,
       CASE WHEN shape = 'plain' THEN unit_name2 WHEN shape = 'parenthesised' THEN unit_name3 END AS specificEpithet,
       CASE WHEN shape = 'plain' THEN unit_name3 WHEN shape = 'parenthesised' THEN unit_name4 END AS infraspecificEpithet
FROM shaped WHERE shape IS NOT NULL
