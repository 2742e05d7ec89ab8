SELECT lower(trim(expert)) AS name_key, count(DISTINCT expert_id) AS experts,
       list_sort(list(DISTINCT expert_id)) AS expert_ids
FROM experts
GROUP BY 1 HAVING count(DISTINCT expert_id) >= 2
