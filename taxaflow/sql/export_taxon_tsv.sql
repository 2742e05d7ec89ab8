SELECT concat_ws(chr(9), 'ID', 'parentID', 'nameID', 'provisional', 'scrutinizer', 'scrutinizerDate', 'referenceID', 'extinct', 'link', 'remarks') AS line
UNION ALL
SELECT concat_ws(chr(9),
                 coalesce(CAST(t."ID" AS VARCHAR), 'NULL'),
                 coalesce(CAST(t."parentID" AS VARCHAR), 'NULL'),
                 coalesce(CAST(t."nameID" AS VARCHAR), 'NULL'),
                 coalesce(CASE WHEN t."provisional" THEN '1' WHEN NOT t."provisional" THEN '0' END, 'NULL'),
                 coalesce(replace(replace(replace(replace(t."scrutinizer", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(strftime(t."scrutinizerDate", '%Y-%m-%d'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."referenceID", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(CASE WHEN t."extinct" THEN '1' WHEN NOT t."extinct" THEN '0' END, 'NULL'),
                 coalesce(replace(replace(replace(replace(t."link", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."remarks", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL')) AS line
FROM {{build_taxon}} AS t
