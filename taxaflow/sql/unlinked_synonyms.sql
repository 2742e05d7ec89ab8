SELECT tsn, kingdom_id, name_usage, unaccept_reason
FROM taxonomic_units tu
WHERE unaccept_reason IS NOT NULL
  AND lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact')
  AND NOT coalesce(lower(rtrim(name_usage)) IN ('valid', 'accepted'), false)
  AND NOT EXISTS (SELECT 1 FROM synonym_links sl WHERE sl.tsn = tu.tsn)
