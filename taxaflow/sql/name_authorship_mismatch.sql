SELECT tsn, kingdom_id, taxon_author_id FROM taxonomic_units tu
WHERE taxon_author_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxon_authors_lkp a WHERE a.taxon_author_id = tu.taxon_author_id)
