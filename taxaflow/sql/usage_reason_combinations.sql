SELECT kingdom_id, lower(rtrim(name_usage)) AS usage_key, lower(rtrim(unaccept_reason)) AS reason_key,
       count(*) AS names
FROM taxonomic_units
GROUP BY ALL
