SELECT h.tsn, EXISTS (SELECT 1 FROM extinct e WHERE e.tsn = h.tsn) AS extinct FROM hierarchy h
