SELECT * FROM (
    SELECT h.tsn, h.parent_tsn,
           coalesce(c.rank_id <= p.rank_id, false) AS rank_not_below,
           c.kingdom_id IS DISTINCT FROM p.kingdom_id AS kingdom_differs,
           coalesce(c.rank_id > 180 AND p.rank_id >= 180, false)
               AND lower(rtrim(c.unit_name1)) IS DISTINCT FROM lower(rtrim(p.unit_name1)) AS genus_differs
    FROM hierarchy h JOIN taxonomic_units c ON c.tsn = h.tsn JOIN taxonomic_units p ON p.tsn = h.parent_tsn)
WHERE rank_not_below OR kingdom_differs OR genus_differs
