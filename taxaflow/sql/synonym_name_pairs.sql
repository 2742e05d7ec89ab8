SELECT s.ID, own.scientificName AS synonym_name, acc.scientificName AS accepted_name
FROM {{build_synonym}} AS s
LEFT JOIN {{build_name}} AS own ON own.ID = s.nameID
LEFT JOIN {{build_name}} AS acc ON acc.ID = s.taxonID
