SELECT concat_ws(chr(9), 'ID', 'citation', 'author', 'title', 'year', 'source', 'details', 'remarks') AS line
UNION ALL
SELECT concat_ws(chr(9),
                 coalesce(CAST(t."ID" AS VARCHAR), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."citation", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."author", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."title", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(CAST(t."year" AS VARCHAR), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."source", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."details", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."remarks", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL')) AS line
FROM {{build_reference}} AS t
