SELECT h.tsn, h.parent_tsn AS tree_parent_tsn, tu.parent_tsn AS unit_parent_tsn
FROM hierarchy h JOIN taxonomic_units tu ON tu.tsn = h.tsn
WHERE h.parent_tsn IS DISTINCT FROM tu.parent_tsn
