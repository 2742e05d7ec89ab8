WITH shaped AS (
    SELECT *,
           CASE WHEN rank_id < 220 THEN 'uninomial'
                WHEN rank_id >= 220 AND length(unit_name2) >= 2 AND unit_name2 LIKE '(%' AND unit_name2 LIKE '%)' THEN 'parenthesised'
                WHEN rank_id >= 220 AND unit_name2 IS NOT NULL THEN 'plain' END AS shape
    FROM taxonomic_units)
SELECT c.tsn,
       regexp_replace(p.unit_name2, '(?s)\((.+)\)', '\1') AS infragenericEpithet,
       concat_ws(' ',
                 CASE WHEN c.shape <> 'uninomial' THEN c.unit_name1 END,
                 p.unit_name2,
                 CASE WHEN c.shape = 'plain' THEN c.unit_name2 WHEN c.shape = 'parenthesised' THEN c.unit_name3 END,
                 CASE WHEN c.shape = 'plain' THEN c.unit_name3 WHEN c.shape = 'parenthesised' THEN c.unit_name4 END) AS scientificName
FROM shaped c JOIN taxonomic_units p ON p.tsn = c.parent_tsn AND p.rank_id = 190
WHERE c.shape IS NOT NULL
