WITH shaped AS (
    SELECT tu.*,
           CASE WHEN rank_id < 220 THEN 'uninomial'
                WHEN rank_id >= 220 AND length(unit_name2) >= 2 AND unit_name2 LIKE '(%' AND unit_name2 LIKE '%)' THEN 'parenthesised'
                WHEN rank_id >= 220 AND unit_name2 IS NOT NULL THEN 'plain' END AS shape
    FROM taxonomic_units tu),
usable AS (
    SELECT * FROM shaped
    WHERE shape IS NOT NULL
      AND (unaccept_reason IS NULL
           OR lower(rtrim(unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact'))),
firsts AS (
    SELECT tsn,
           arg_min(coalesce(lower(rtrim(original_desc_ind)) = 'y', false),
                   (lower(rtrim(doc_id_prefix)) IS NULL, lower(rtrim(doc_id_prefix)),
                    documentation_id IS NULL, documentation_id,
                    lower(rtrim(original_desc_ind)) IS NULL, lower(rtrim(original_desc_ind)))) AS original
    FROM reference_links GROUP BY tsn),
pubs AS (
    SELECT tsn, min(documentation_id) AS publishedInID FROM reference_links
    WHERE lower(rtrim(doc_id_prefix)) = 'pub' AND lower(rtrim(original_desc_ind)) = 'y'
    GROUP BY tsn),
ranks AS (SELECT DISTINCT kingdom_id, rank_id, lower(rank_name) AS rank FROM taxon_unit_types),
rules(k, usage, reason, digits) AS (VALUES
    (5, 'valid', NULL, '0000224'), (5, 'invalid', 'homonym & junior synonym', '0000287'),
    (5, 'invalid', 'junior homonym', '0000289'), (5, 'invalid', 'junior synonym', '0000276'),
    (5, 'invalid', 'misapplied', '0000274'), (5, 'invalid', 'nomen dubium', '0000225'),
    (5, 'invalid', 'nomen oblitum', '0000284'), (5, 'invalid', 'original name/combination', '0000132'),
    (5, 'invalid', 'other, see comments', '0000272'), (5, 'invalid', 'subsequent name/combination', '0000131'),
    (5, 'invalid', 'unavailable, database artifact', '0000028'),
    (5, 'invalid', 'unavailable, incorrect orig. spelling', '0000044'),
    (5, 'invalid', 'unavailable, literature misspelling', '0000275'),
    (5, 'invalid', 'unavailable, nomen nudum', '0000174'), (5, 'invalid', 'unavailable, other', '0000168'),
    (5, 'invalid', 'unavailable, suppressed by ruling', '0000219'),
    (5, 'invalid', 'unjustified emendation', '0000278'), (5, 'invalid', 'unnecessary replacement', '0000279'),
    (5, 'invalid', 'unspecified in provided data', '0000272'),
    (2, 'valid', NULL, '0000224'), (2, 'invalid', 'junior synonym', '0000276'),
    (2, 'invalid', 'original name/combination', '0000132'), (2, 'invalid', 'other, see comments', '0000272'),
    (2, 'invalid', 'subsequent name/combination', '0000131'), (2, 'invalid', 'unavailable, nomen nudum', '0000174'),
    (7, 'valid', NULL, '0000081'), (7, 'invalid', 'junior synonym', '0000096'),
    (7, 'invalid', 'original name/combination', '0000132'), (7, 'invalid', 'subsequent name/combination', '0000135'),
    (7, 'invalid', 'unavailable, literature misspelling', '0000099'), (7, 'invalid', 'unavailable, other', '0000083'),
    (7, 'invalid', 'unavailable, suppressed by ruling', '0000104'),
    (1, 'valid', NULL, '0000081'), (1, 'invalid', 'junior synonym', '0000096'),
    (1, 'invalid', 'original name/combination', '0000132'), (1, 'invalid', 'other, see comments', '0000093'),
    (1, 'invalid', 'subsequent name/combination', '0000135'), (1, 'invalid', 'unavailable, other', '0000083'),
    (1, 'invalid', 'unavailable, suppressed by ruling', '0000104'), (1, 'invalid', 'unspecified in provided data', '0000093'),
    (6, 'accepted', NULL, '0000383'), (6, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (6, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (6, 'not accepted', 'invalidly published, other', '0000008'),
    (6, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (6, 'not accepted', 'other, see comments', '0000369'), (6, 'not accepted', 'rejected name', '0000385'),
    (6, 'not accepted', 'synonym', '0000372'),
    (4, 'accepted', NULL, '0000383'), (4, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (4, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (4, 'not accepted', 'invalidly published, other', '0000008'),
    (4, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (4, 'not accepted', 'other, see comments', '0000369'), (4, 'not accepted', 'synonym', '0000372'),
    (3, 'accepted', NULL, '0000383'), (3, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (3, 'not accepted', 'horticultural', '0000130'),
    (3, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (3, 'not accepted', 'invalidly published, other', '0000008'), (3, 'not accepted', 'misapplied', '0000376'),
    (3, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (3, 'not accepted', 'other, see comments', '0000369'), (3, 'not accepted', 'rejected name', '0000385'),
    (3, 'not accepted', 'superfluous renaming (illegitimate)', '0000015'), (3, 'not accepted', 'synonym', '0000372')),
parts AS (
    SELECT u.*,
           ta.taxon_author AS authorship,
           r.rank,
           CASE WHEN u.shape = 'uninomial' THEN u.complete_name END AS uni0,
           CASE WHEN u.shape IN ('plain', 'parenthesised') THEN u.unit_name1 END AS genus,
           CASE WHEN u.shape = 'parenthesised' THEN regexp_replace(u.unit_name2, '(?s)\((.+)\)', '\1') END AS infra0,
           CASE WHEN u.shape = 'plain' THEN u.unit_name2 WHEN u.shape = 'parenthesised' THEN u.unit_name3 END AS specificEpithet,
           CASE WHEN u.shape = 'plain' THEN u.unit_name3 WHEN u.shape = 'parenthesised' THEN u.unit_name4 END AS infraspecificEpithet,
           par.tsn AS parent_key,
           par.unit_name2 AS parent_name2
    FROM usable u
    LEFT JOIN taxon_authors_lkp ta ON u.taxon_author_id = ta.taxon_author_id
    LEFT JOIN ranks r ON u.kingdom_id = r.kingdom_id AND u.rank_id = r.rank_id
    LEFT JOIN taxonomic_units par ON u.parent_tsn = par.tsn AND par.rank_id = 190)
SELECT p.tsn AS ID,
       CASE WHEN parent_key IS NOT NULL
                 THEN concat_ws(' ', genus, parent_name2, specificEpithet, infraspecificEpithet)
            WHEN lower(rtrim(rank)) = 'subgenus' THEN regexp_replace(unit_name2, '(?s)\((.+)\)', '\1')
            ELSE complete_name END AS scientificName,
       authorship,
       rank,
       CASE WHEN lower(rtrim(rank)) = 'subgenus' THEN regexp_replace(unit_name2, '(?s)\((.+)\)', '\1') ELSE uni0 END AS uninomial,
       genus,
       CASE WHEN parent_key IS NOT NULL THEN regexp_replace(parent_name2, '(?s)\((.+)\)', '\1') ELSE infra0 END AS infragenericEpithet,
       specificEpithet,
       infraspecificEpithet,
       coalesce(f.original, false) AS original,
       pb.publishedInID,
       CASE WHEN p.kingdom_id IN (1, 7) THEN 'bacterial' WHEN p.kingdom_id IN (2, 5) THEN 'zoological'
            WHEN p.kingdom_id IN (3, 4, 6) THEN 'botanical' END AS code,
       'http://purl.obolibrary.org/obo/NOMEN_' || rl.digits AS status,
       'https://www.itis.gov/servlet/SingleRpt/SingleRpt?search_topic=TSN&search_value=' || CAST(p.tsn AS VARCHAR) AS link
FROM parts p
LEFT JOIN firsts f ON f.tsn = p.tsn
LEFT JOIN pubs pb ON pb.tsn = p.tsn
LEFT JOIN rules rl ON rl.k = p.kingdom_id AND rl.usage = lower(rtrim(p.name_usage))
                  AND rl.reason IS NOT DISTINCT FROM lower(rtrim(p.unaccept_reason))
