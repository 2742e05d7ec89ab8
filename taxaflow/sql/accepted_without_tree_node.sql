SELECT tsn, kingdom_id, rank_id, complete_name FROM taxonomic_units tu
WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted')
  AND NOT EXISTS (SELECT 1 FROM hierarchy h WHERE h.tsn = tu.tsn)
