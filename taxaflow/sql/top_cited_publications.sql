WITH cited AS (
    SELECT p.publication_id, p.title, count(DISTINCT rl.tsn) AS taxa
    FROM reference_links rl JOIN publications p ON p.publication_id = rl.documentation_id
    WHERE lower(rtrim(rl.doc_id_prefix)) = 'pub'
    GROUP BY p.publication_id, p.title)
SELECT publication_id, title, taxa,
       CAST(row_number() OVER (ORDER BY taxa DESC, publication_id ASC) AS INTEGER) AS place
FROM cited
QUALIFY place <= 20
