SELECT h.tsn, (SELECT count(*) FROM hierarchy c WHERE c.parent_tsn = h.tsn) AS children FROM hierarchy h
