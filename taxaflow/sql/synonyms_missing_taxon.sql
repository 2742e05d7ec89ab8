SELECT CAST(sl.tsn_accepted AS VARCHAR) || '-' || CAST(sl.tsn AS VARCHAR) AS ID,
       sl.tsn_accepted AS taxonID, sl.tsn AS nameID
FROM synonym_links sl
WHERE sl.tsn IN (SELECT tsn FROM taxonomic_units
                 WHERE lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact'))
  AND sl.tsn_accepted NOT IN (SELECT tsn FROM hierarchy)
