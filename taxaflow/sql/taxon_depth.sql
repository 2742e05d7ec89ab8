WITH RECURSIVE edges AS (
    SELECT h.tsn, p.tsn AS parent
    FROM hierarchy h LEFT JOIN hierarchy p ON p.tsn = h.parent_tsn AND h.parent_tsn <> 0),
walk(start, cur, steps, path) AS (
    SELECT tsn, tsn, 0, [tsn] FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.steps + 1, list_append(w.path, e.parent)
    FROM walk w JOIN edges e ON e.tsn = w.cur
    WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)),
last AS (
    SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start)
SELECT l.start AS tsn,
       CASE WHEN e.parent IS NULL THEN CAST(l.steps AS INTEGER) END AS depth,
       CASE WHEN e.parent IS NULL THEN l.cur END AS root_tsn
FROM last l JOIN edges e ON e.tsn = l.cur
