SELECT lower(rtrim(language)) AS language_key, count(*) AS names, count(DISTINCT taxonID) AS taxa
FROM {{build_vernacular_name}} AS v GROUP BY ALL
