SELECT t.ID, t.parentID, t.provisional, t.extinct, n.scientificName, n.authorship, n.rank
FROM {{build_taxon}} AS t LEFT JOIN {{build_name}} AS n ON n.ID = t.nameID
