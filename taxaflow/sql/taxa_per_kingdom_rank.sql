SELECT c.kingdom_id, c.rank_id, r.rank_name, c.taxa
FROM (SELECT kingdom_id, rank_id, count(*) AS taxa FROM taxonomic_units
      WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted') GROUP BY ALL) c
LEFT JOIN (SELECT DISTINCT kingdom_id, rank_id, rank_name FROM taxon_unit_types) r
  ON r.kingdom_id = c.kingdom_id AND r.rank_id = c.rank_id
