SELECT h.tsn AS ID, tu.tsn IS NOT NULL AS has_unit
FROM hierarchy h LEFT JOIN taxonomic_units tu ON tu.tsn = h.tsn
WHERE tu.tsn IS NULL
   OR NOT (CASE WHEN tu.rank_id < 220 THEN true
                WHEN tu.rank_id >= 220 AND tu.unit_name2 IS NOT NULL THEN true ELSE false END
           AND (tu.unaccept_reason IS NULL
                OR lower(rtrim(tu.unaccept_reason)) NOT IN ('unavailable, database artifact', 'database artifact')))
