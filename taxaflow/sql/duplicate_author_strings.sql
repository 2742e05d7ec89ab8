SELECT rtrim(regexp_replace(taxon_author, ' +,', ',', 'g'), ' ') AS authorship,
       list_sort(list(taxon_author_id)) AS taxon_author_ids
FROM taxon_authors_lkp
GROUP BY 1 HAVING count(*) >= 2
