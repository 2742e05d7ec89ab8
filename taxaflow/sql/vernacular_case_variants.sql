SELECT tsn, lower(rtrim(vernacular_name)) AS name_key, lower(rtrim(language)) AS language_key,
       count(*) AS spellings
FROM (SELECT DISTINCT tsn, vernacular_name, language FROM vernaculars)
GROUP BY ALL HAVING count(*) > 1
