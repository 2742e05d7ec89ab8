SELECT upper(lower(rtrim(doc_id_prefix))) AS kind, documentation_id, count(*) AS links, count(DISTINCT tsn) AS taxa
FROM reference_links rl
WHERE (lower(rtrim(doc_id_prefix)) = 'pub' AND NOT EXISTS (SELECT 1 FROM publications p WHERE p.publication_id = rl.documentation_id))
   OR (lower(rtrim(doc_id_prefix)) = 'exp' AND NOT EXISTS (SELECT 1 FROM experts e WHERE e.expert_id = rl.documentation_id))
GROUP BY ALL
