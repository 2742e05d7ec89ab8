SELECT tsn, string_agg(CAST(documentation_id AS VARCHAR), ',' ORDER BY documentation_id) AS referenceID
FROM reference_links
WHERE lower(rtrim(doc_id_prefix)) = 'pub'
GROUP BY tsn
