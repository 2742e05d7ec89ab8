WITH species AS (
    SELECT c.tsn, c.family_tsn, e.extinct
    FROM {{classification_paths}} AS c JOIN {{flag_extinct}} AS e USING (tsn) JOIN taxonomic_units tu USING (tsn)
    WHERE tu.rank_id = 220 AND lower(rtrim(tu.name_usage)) IN ('valid', 'accepted')),
areas AS (SELECT DISTINCT taxonID AS tsn, lower(rtrim(area)) AS area_key FROM {{build_distribution}} AS d)
SELECT s.family_tsn, any_value(f.complete_name) AS family, a.area_key, count(*) AS species,
       count(*) FILTER (WHERE s.extinct) AS extinct_species
FROM species s LEFT JOIN areas a USING (tsn) LEFT JOIN taxonomic_units f ON f.tsn = s.family_tsn
GROUP BY s.family_tsn, a.area_key
