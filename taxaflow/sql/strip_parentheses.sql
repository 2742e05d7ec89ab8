SELECT tsn, regexp_replace(unit_name2, '(?s)\((.+)\)', '\1') AS stripped FROM taxonomic_units
