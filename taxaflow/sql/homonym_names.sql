SELECT kingdom_id, lower(rtrim(complete_name)) AS name_key, list_sort(list(tsn)) AS tsns
FROM taxonomic_units
WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted')
GROUP BY ALL HAVING count(*) >= 2
