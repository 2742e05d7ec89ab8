SELECT lower(rtrim(area)) AS area_key, count(*) AS records, count(DISTINCT taxonID) AS taxa
FROM {{build_distribution}} AS d GROUP BY ALL
