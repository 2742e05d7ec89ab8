SELECT tu.tsn, p.publishedInID
FROM taxonomic_units tu
LEFT JOIN (SELECT tsn, min(documentation_id) AS publishedInID FROM reference_links
           WHERE lower(rtrim(doc_id_prefix)) = 'pub' AND lower(rtrim(original_desc_ind)) = 'y'
           GROUP BY tsn) p ON p.tsn = tu.tsn
