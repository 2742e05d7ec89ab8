SELECT rl.tsn, string_agg(e.expert, ',' ORDER BY rl.documentation_id) AS scrutinizer
FROM reference_links rl JOIN experts e ON rl.documentation_id = e.expert_id
WHERE lower(rtrim(rl.doc_id_prefix)) = 'exp'
GROUP BY rl.tsn
