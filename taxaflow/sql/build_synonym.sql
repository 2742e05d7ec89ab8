SELECT CAST(sl.tsn_accepted AS VARCHAR) || '-' || CAST(sl.tsn AS VARCHAR) AS ID,
       sl.tsn_accepted AS taxonID,
       sl.tsn AS nameID,
       'synonym' AS status
FROM synonym_links sl
WHERE sl.tsn IN (SELECT tsn FROM taxonomic_units
                 WHERE unaccept_reason IS NOT NULL
                   AND lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact'))
