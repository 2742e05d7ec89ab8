SELECT tsn, CASE WHEN kingdom_id IN (1, 7) THEN 'bacterial' WHEN kingdom_id IN (2, 5) THEN 'zoological'
                 WHEN kingdom_id IN (3, 4, 6) THEN 'botanical' END AS code
FROM taxonomic_units
