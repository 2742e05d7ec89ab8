SELECT tsn, tsn AS accepted_tsn FROM taxonomic_units
WHERE coalesce(lower(rtrim(name_usage)) IN ('valid', 'accepted'), false)
UNION ALL
SELECT tu.tsn, sl.tsn_accepted AS accepted_tsn
FROM taxonomic_units tu LEFT JOIN synonym_links sl ON sl.tsn = tu.tsn
WHERE NOT coalesce(lower(rtrim(tu.name_usage)) IN ('valid', 'accepted'), false)
