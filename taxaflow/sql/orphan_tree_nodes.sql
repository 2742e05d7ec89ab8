SELECT tsn, parent_tsn FROM hierarchy h
WHERE parent_tsn IS NOT NULL AND parent_tsn <> 0
  AND NOT EXISTS (SELECT 1 FROM hierarchy p WHERE p.tsn = h.parent_tsn)
