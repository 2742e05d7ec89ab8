SELECT tsn, min_pair.n AS vernacular_name, min_pair.l AS language
FROM (
    SELECT tsn, min({'n': vernacular_name, 'l': language}) AS min_pair
    FROM vernaculars
    GROUP BY tsn, lower(rtrim(vernacular_name)), lower(rtrim(language)))
