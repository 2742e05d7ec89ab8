SELECT sl.tsn, sl.tsn_accepted, tu.name_usage AS accepted_usage
FROM synonym_links sl JOIN taxonomic_units tu ON tu.tsn = sl.tsn_accepted
WHERE NOT coalesce(lower(rtrim(tu.name_usage)) IN ('valid', 'accepted'), false)
