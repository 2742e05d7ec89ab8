SELECT code, rank, count(*) AS names FROM {{build_name}} AS n GROUP BY ALL
