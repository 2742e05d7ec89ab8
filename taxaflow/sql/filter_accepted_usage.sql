SELECT tsn FROM taxonomic_units WHERE lower(rtrim(name_usage)) IN ('valid', 'accepted')
