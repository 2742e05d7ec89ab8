WITH scr AS (
    SELECT rl.tsn, string_agg(e.expert, ',' ORDER BY rl.documentation_id) AS scrutinizer
    FROM reference_links rl JOIN experts e ON rl.documentation_id = e.expert_id
    WHERE lower(rtrim(rl.doc_id_prefix)) = 'exp'
    GROUP BY rl.tsn),
ref AS (
    SELECT tsn, string_agg(CAST(documentation_id AS VARCHAR), ',' ORDER BY documentation_id) AS referenceID
    FROM reference_links
    WHERE lower(rtrim(doc_id_prefix)) = 'pub'
    GROUP BY tsn),
ext AS (SELECT DISTINCT tsn FROM extinct WHERE tsn IS NOT NULL)
SELECT h.tsn AS ID,
       h.parent_tsn AS parentID,
       h.tsn AS nameID,
       coalesce(lower(rtrim(tu.uncertain_prnt_ind)) = 'yes', false) AS provisional,
       scr.scrutinizer,
       tu.update_date AS scrutinizerDate,
       ref.referenceID,
       ext.tsn IS NOT NULL AS extinct,
       'https://www.itis.gov/servlet/SingleRpt/SingleRpt?search_topic=TSN&search_value=' || CAST(h.tsn AS VARCHAR) AS link,
       CAST(NULL AS VARCHAR) AS remarks
FROM hierarchy h
LEFT JOIN taxonomic_units tu ON h.tsn = tu.tsn
LEFT JOIN scr ON scr.tsn = h.tsn
LEFT JOIN ref ON ref.tsn = h.tsn
LEFT JOIN ext ON ext.tsn = h.tsn
