WITH genera AS (
    SELECT tsn, complete_name FROM taxonomic_units
    WHERE rank_id = 180 AND lower(rtrim(name_usage)) IN ('valid', 'accepted')),
species AS (
    SELECT tsn, parent_tsn FROM taxonomic_units
    WHERE rank_id = 220 AND lower(rtrim(name_usage)) IN ('valid', 'accepted'))
SELECT g.tsn, g.complete_name,
       (SELECT count(*) FROM species s
        WHERE s.parent_tsn = g.tsn
           OR s.parent_tsn IN (SELECT sg.tsn FROM taxonomic_units sg
                               WHERE sg.rank_id = 190 AND sg.parent_tsn = g.tsn)) AS species
FROM genera g
