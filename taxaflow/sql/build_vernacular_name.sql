SELECT tsn AS taxonID, min_pair.n AS name, CAST(NULL AS VARCHAR) AS transliteration,
       min_pair.l AS language, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS area,
       CAST(NULL AS VARCHAR) AS sex, CAST(NULL AS VARCHAR) AS referenceID
FROM (
    SELECT tsn, min({'n': vernacular_name, 'l': language}) AS min_pair
    FROM vernaculars
    WHERE tsn IN (SELECT tsn FROM taxonomic_units WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted'))
    GROUP BY tsn, lower(rtrim(vernacular_name)), lower(rtrim(language)))
