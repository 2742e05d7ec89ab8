SELECT e.tsn, EXISTS (SELECT 1 FROM taxonomic_units tu WHERE tu.tsn = e.tsn) AS is_unit
FROM (SELECT DISTINCT tsn FROM extinct WHERE tsn IS NOT NULL) e
WHERE NOT EXISTS (SELECT 1 FROM hierarchy h WHERE h.tsn = e.tsn)
