SELECT tsn FROM taxonomic_units
WHERE lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact')
