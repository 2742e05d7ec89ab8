WITH taxon AS {{build_taxon}},
name AS {{build_name}},
syn AS {{build_synonym}},
dist AS {{build_distribution}},
vern AS {{build_vernacular_name}},
ref AS {{build_reference}},
cited AS (
    SELECT DISTINCT t.ID, CAST(unnest(string_split(t.referenceID, ',')) AS BIGINT) AS ref_id
    FROM taxon t WHERE t.referenceID IS NOT NULL)
SELECT 'Taxon' AS "table", 'parentID' AS field, CAST(t.ID AS VARCHAR) AS ID, t.parentID AS missing_id
FROM taxon t
WHERE t.parentID IS NOT NULL AND t.parentID <> 0 AND t.parentID NOT IN (SELECT ID FROM taxon)
UNION ALL
SELECT 'Taxon', 'nameID', CAST(t.ID AS VARCHAR), t.nameID FROM taxon t
WHERE t.nameID NOT IN (SELECT ID FROM name)
UNION ALL
SELECT 'Taxon', 'referenceID', CAST(c.ID AS VARCHAR), c.ref_id FROM cited c
WHERE c.ref_id NOT IN (SELECT ID FROM ref)
UNION ALL
SELECT 'Name', 'publishedInID', CAST(n.ID AS VARCHAR), n.publishedInID FROM name n
WHERE n.publishedInID IS NOT NULL AND n.publishedInID NOT IN (SELECT ID FROM ref)
UNION ALL
SELECT 'Synonym', 'taxonID', s.ID, s.taxonID FROM syn s WHERE s.taxonID NOT IN (SELECT ID FROM taxon)
UNION ALL
SELECT 'Synonym', 'nameID', s.ID, s.nameID FROM syn s WHERE s.nameID NOT IN (SELECT ID FROM name)
UNION ALL
SELECT DISTINCT 'Distribution', 'taxonID', CAST(d.taxonID AS VARCHAR), d.taxonID FROM dist d
WHERE d.taxonID NOT IN (SELECT ID FROM taxon)
UNION ALL
SELECT DISTINCT 'VernacularName', 'taxonID', CAST(v.taxonID AS VARCHAR), v.taxonID FROM vern v
WHERE v.taxonID NOT IN (SELECT ID FROM taxon)
