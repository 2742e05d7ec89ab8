SELECT d.tsn, d.depth, d.root_tsn, c.kingdom_tsn, c.phylum_tsn, c.class_tsn, c.order_tsn,
       c.family_tsn, c.genus_tsn, n.descendants, y.cycle_length
FROM {{taxon_depth}} AS d
JOIN {{classification_paths}} AS c ON c.tsn = d.tsn
JOIN {{descendant_counts}} AS n ON n.tsn = d.tsn
LEFT JOIN {{hierarchy_cycles}} AS y ON y.tsn = d.tsn
