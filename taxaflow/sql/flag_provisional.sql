SELECT tsn, coalesce(lower(rtrim(uncertain_prnt_ind)) = 'yes', false) AS provisional FROM taxonomic_units
