SELECT tsn, 'https://www.itis.gov/servlet/SingleRpt/SingleRpt?search_topic=TSN&search_value=' || CAST(tsn AS VARCHAR) AS link
FROM taxonomic_units
