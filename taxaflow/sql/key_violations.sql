SELECT tsn, count(*) AS n FROM extinct GROUP BY tsn HAVING tsn IS NULL OR count(*) > 1
