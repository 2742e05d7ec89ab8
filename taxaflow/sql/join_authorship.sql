SELECT tu.tsn, ta.taxon_author AS authorship
FROM taxonomic_units tu LEFT JOIN taxon_authors_lkp ta ON ta.taxon_author_id = tu.taxon_author_id
