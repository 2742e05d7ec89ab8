WITH RECURSIVE edges AS (
    SELECT h.tsn, p.tsn AS parent
    FROM hierarchy h LEFT JOIN hierarchy p ON p.tsn = h.parent_tsn AND h.parent_tsn <> 0),
walk(start, cur, steps, path) AS (
    SELECT tsn, tsn, 0, [tsn] FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.steps + 1, list_append(w.path, e.parent)
    FROM walk w JOIN edges e ON e.tsn = w.cur
    WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)),
ranked AS (
    SELECT w.start, w.cur, w.steps, tu.rank_id
    FROM walk w LEFT JOIN taxonomic_units tu ON tu.tsn = w.cur)
SELECT start AS tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 10) AS kingdom_tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 30) AS phylum_tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 60) AS class_tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 100) AS order_tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 140) AS family_tsn,
       arg_min(cur, steps) FILTER (WHERE rank_id = 180) AS genus_tsn
FROM ranked GROUP BY start
