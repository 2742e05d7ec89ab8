SELECT tsn FROM taxonomic_units
WHERE unaccept_reason IS NULL
   OR lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact')
