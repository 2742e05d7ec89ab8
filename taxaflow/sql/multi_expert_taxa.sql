SELECT rl.tsn, count(*) AS links
FROM reference_links rl JOIN experts e
  ON rl.documentation_id = e.expert_id AND lower(rtrim(rl.doc_id_prefix)) = lower(rtrim(e.expert_id_prefix))
GROUP BY rl.tsn HAVING count(*) > 1
