SELECT e.expert_id, e.expert, count(rl.tsn) AS links, count(DISTINCT rl.tsn) AS taxa
FROM experts e
LEFT JOIN reference_links rl ON rl.documentation_id = e.expert_id AND lower(rtrim(rl.doc_id_prefix)) = 'exp'
GROUP BY e.expert_id, e.expert
