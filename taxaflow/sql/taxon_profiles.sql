WITH names AS (SELECT ID, scientificName, authorship, rank FROM {{build_name}} AS n),
synonyms AS (
    SELECT s.taxonID AS ID, list_sort(list(DISTINCT n.scientificName)) AS items
    FROM {{build_synonym}} AS s JOIN names n ON n.ID = s.nameID WHERE n.scientificName IS NOT NULL GROUP BY ALL),
vernaculars AS (
    SELECT taxonID AS ID, list_sort(list(DISTINCT {'name': name, 'language': language})) AS items
    FROM {{build_vernacular_name}} AS v GROUP BY ALL),
areas AS (SELECT taxonID AS ID, list_sort(list(DISTINCT area)) AS items FROM {{build_distribution}} AS d GROUP BY ALL),
cited AS (
    SELECT t.ID, list_sort(list(DISTINCT {'ID': r.ID, 'author': r.author, 'title': r.title, 'year': r.year}),
                           'ASC', 'NULLS FIRST') AS items
    FROM (SELECT ID, unnest(string_split(referenceID, ',')) AS reference FROM {{build_taxon}} AS x) AS t
    JOIN {{build_reference}} AS r ON r.ID = CAST(t.reference AS BIGINT) GROUP BY ALL)
SELECT t.ID, t.extinct, n.scientificName, n.authorship, n.rank,
       coalesce(s.items, []) AS synonyms, coalesce(v.items, []) AS vernaculars, coalesce(a.items, []) AS areas,
       coalesce(c.items, []) AS "references"
FROM {{build_taxon}} AS t LEFT JOIN names n ON n.ID = t.nameID LEFT JOIN synonyms s ON s.ID = t.ID
LEFT JOIN vernaculars v ON v.ID = t.ID LEFT JOIN areas a ON a.ID = t.ID LEFT JOIN cited c ON c.ID = t.ID
