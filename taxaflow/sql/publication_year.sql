SELECT publication_id, CAST(year(actual_pub_date) AS INTEGER) AS year FROM publications
