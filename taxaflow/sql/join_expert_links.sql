SELECT rl.tsn, rl.documentation_id, e.expert
FROM reference_links rl JOIN experts e ON e.expert_id = rl.documentation_id
WHERE lower(rtrim(rl.doc_id_prefix)) = 'exp'
