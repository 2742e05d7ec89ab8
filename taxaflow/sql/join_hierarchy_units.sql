SELECT h.tsn, h.parent_tsn AS tree_parent_tsn, tu.parent_tsn AS unit_parent_tsn, tu.kingdom_id, tu.rank_id,
       tu.complete_name, tu.name_usage, tu.update_date
FROM hierarchy h LEFT JOIN taxonomic_units tu ON tu.tsn = h.tsn
