SELECT concat_ws(chr(9), 'taxonID', 'name', 'transliteration', 'language', 'country', 'area', 'sex', 'referenceID') AS line
UNION ALL
SELECT concat_ws(chr(9),
                 coalesce(CAST(t."taxonID" AS VARCHAR), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."name", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."transliteration", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."language", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."country", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."area", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."sex", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL'),
                 coalesce(replace(replace(replace(replace(t."referenceID", '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(0), '\0'), 'NULL')) AS line
FROM {{build_vernacular_name}} AS t
