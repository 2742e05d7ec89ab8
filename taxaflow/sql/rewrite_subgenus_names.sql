SELECT tu.tsn, regexp_replace(tu.unit_name2, '(?s)\((.+)\)', '\1') AS uninomial,
       regexp_replace(tu.unit_name2, '(?s)\((.+)\)', '\1') AS scientificName
FROM taxonomic_units tu
JOIN (SELECT DISTINCT kingdom_id, rank_id, lower(rank_name) AS rank FROM taxon_unit_types) r
  ON r.kingdom_id = tu.kingdom_id AND r.rank_id = tu.rank_id
WHERE lower(rtrim(r.rank)) = 'subgenus'
  AND (tu.rank_id < 220 OR (tu.rank_id >= 220 AND tu.unit_name2 IS NOT NULL))
