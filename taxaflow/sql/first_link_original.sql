WITH ranked AS (
    SELECT tsn, original_desc_ind,
           row_number() OVER (PARTITION BY tsn ORDER BY lower(rtrim(doc_id_prefix)) ASC NULLS LAST,
                              documentation_id ASC NULLS LAST,
                              lower(rtrim(original_desc_ind)) ASC NULLS LAST) AS rn
    FROM reference_links)
SELECT tu.tsn, coalesce(lower(rtrim(r.original_desc_ind)) = 'y', false) AS original
FROM taxonomic_units tu LEFT JOIN ranked r ON r.tsn = tu.tsn AND r.rn = 1
