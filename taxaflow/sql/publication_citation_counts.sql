WITH counts AS (
    SELECT documentation_id AS publication_id, count(*) AS links, count(DISTINCT tsn) AS taxa
    FROM reference_links WHERE lower(rtrim(doc_id_prefix)) = 'pub' GROUP BY 1),
originals AS (
    SELECT publishedInID AS publication_id, count(*) AS original_for
    FROM (SELECT tu.tsn, min(rl.documentation_id) AS publishedInID
          FROM taxonomic_units tu JOIN reference_links rl ON rl.tsn = tu.tsn
          WHERE lower(rtrim(rl.doc_id_prefix)) = 'pub' AND lower(rtrim(rl.original_desc_ind)) = 'y'
          GROUP BY tu.tsn)
    GROUP BY 1)
SELECT p.publication_id, coalesce(c.links, 0) AS links, coalesce(c.taxa, 0) AS taxa,
       coalesce(o.original_for, 0) AS original_for
FROM publications p
LEFT JOIN counts c ON c.publication_id = p.publication_id
LEFT JOIN originals o ON o.publication_id = p.publication_id
