SELECT tu.tsn, r.rank
FROM taxonomic_units tu
LEFT JOIN (SELECT DISTINCT kingdom_id, rank_id, lower(rank_name) AS rank FROM taxon_unit_types) r
  ON r.kingdom_id = tu.kingdom_id AND r.rank_id = tu.rank_id
