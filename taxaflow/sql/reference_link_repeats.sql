SELECT tsn, doc_id_prefix, documentation_id, original_desc_ind, initial_desc_ind, change_track_id,
       vernacular_name, update_date, count(*) AS copies
FROM reference_links GROUP BY ALL HAVING count(*) >= 2
