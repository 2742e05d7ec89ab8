SELECT 'Taxon' AS "table", count(*) AS "rows" FROM {{build_taxon}} AS t
UNION ALL SELECT 'Name', count(*) FROM {{build_name}} AS n
UNION ALL SELECT 'Synonym', count(*) FROM {{build_synonym}} AS s
UNION ALL SELECT 'Distribution', count(*) FROM {{build_distribution}} AS d
UNION ALL SELECT 'VernacularName', count(*) FROM {{build_vernacular_name}} AS v
UNION ALL SELECT 'Reference', count(*) FROM {{build_reference}} AS r
