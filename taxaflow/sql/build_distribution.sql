SELECT gd.tsn AS taxonID, gd.geographic_value AS area, 'text' AS gazetteer,
       CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS referenceID
FROM geographic_div gd
WHERE gd.tsn IN (SELECT tsn FROM taxonomic_units WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted'))
  AND gd.tsn <> 180092
