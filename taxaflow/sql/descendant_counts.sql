WITH RECURSIVE edges AS (
    SELECT h.tsn, p.tsn AS parent
    FROM hierarchy h LEFT JOIN hierarchy p ON p.tsn = h.parent_tsn AND h.parent_tsn <> 0),
walk(start, cur, steps, path) AS (
    SELECT tsn, tsn, 0, [tsn] FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.steps + 1, list_append(w.path, e.parent)
    FROM walk w JOIN edges e ON e.tsn = w.cur
    WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent))
SELECT e.tsn, (SELECT count(*) FROM walk w WHERE w.cur = e.tsn AND w.steps >= 1) AS descendants
FROM edges e
