SELECT publication_id AS ID, CAST(NULL AS VARCHAR) AS citation, reference_author AS author, title,
       CAST(year(actual_pub_date) AS INTEGER) AS year, publication_name AS source,
       CAST(NULL AS VARCHAR) AS details, pub_comment AS remarks
FROM publications
