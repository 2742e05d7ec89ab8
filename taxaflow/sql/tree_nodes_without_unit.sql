SELECT tsn, parent_tsn FROM hierarchy h
WHERE NOT EXISTS (SELECT 1 FROM taxonomic_units tu WHERE tu.tsn = h.tsn)
