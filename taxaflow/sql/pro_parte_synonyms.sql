SELECT tsn, count(DISTINCT tsn_accepted) AS n_accepted, list_sort(list(DISTINCT tsn_accepted)) AS accepted
FROM synonym_links GROUP BY tsn HAVING count(DISTINCT tsn_accepted) >= 2
