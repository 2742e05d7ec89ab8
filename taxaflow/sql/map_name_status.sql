WITH rules(k, usage, reason, digits) AS (VALUES
    (5, 'valid', NULL, '0000224'), (5, 'invalid', 'homonym & junior synonym', '0000287'),
    (5, 'invalid', 'junior homonym', '0000289'), (5, 'invalid', 'junior synonym', '0000276'),
    (5, 'invalid', 'misapplied', '0000274'), (5, 'invalid', 'nomen dubium', '0000225'),
    (5, 'invalid', 'nomen oblitum', '0000284'), (5, 'invalid', 'original name/combination', '0000132'),
    (5, 'invalid', 'other, see comments', '0000272'), (5, 'invalid', 'subsequent name/combination', '0000131'),
    (5, 'invalid', 'unavailable, database artifact', '0000028'),
    (5, 'invalid', 'unavailable, incorrect orig. spelling', '0000044'),
    (5, 'invalid', 'unavailable, literature misspelling', '0000275'),
    (5, 'invalid', 'unavailable, nomen nudum', '0000174'), (5, 'invalid', 'unavailable, other', '0000168'),
    (5, 'invalid', 'unavailable, suppressed by ruling', '0000219'),
    (5, 'invalid', 'unjustified emendation', '0000278'), (5, 'invalid', 'unnecessary replacement', '0000279'),
    (5, 'invalid', 'unspecified in provided data', '0000272'),
    (2, 'valid', NULL, '0000224'), (2, 'invalid', 'junior synonym', '0000276'),
    (2, 'invalid', 'original name/combination', '0000132'), (2, 'invalid', 'other, see comments', '0000272'),
    (2, 'invalid', 'subsequent name/combination', '0000131'), (2, 'invalid', 'unavailable, nomen nudum', '0000174'),
    (7, 'valid', NULL, '0000081'), (7, 'invalid', 'junior synonym', '0000096'),
    (7, 'invalid', 'original name/combination', '0000132'), (7, 'invalid', 'subsequent name/combination', '0000135'),
    (7, 'invalid', 'unavailable, literature misspelling', '0000099'), (7, 'invalid', 'unavailable, other', '0000083'),
    (7, 'invalid', 'unavailable, suppressed by ruling', '0000104'),
    (1, 'valid', NULL, '0000081'), (1, 'invalid', 'junior synonym', '0000096'),
    (1, 'invalid', 'original name/combination', '0000132'), (1, 'invalid', 'other, see comments', '0000093'),
    (1, 'invalid', 'subsequent name/combination', '0000135'), (1, 'invalid', 'unavailable, other', '0000083'),
    (1, 'invalid', 'unavailable, suppressed by ruling', '0000104'), (1, 'invalid', 'unspecified in provided data', '0000093'),
    (6, 'accepted', NULL, '0000383'), (6, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (6, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (6, 'not accepted', 'invalidly published, other', '0000008'),
    (6, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (6, 'not accepted', 'other, see comments', '0000369'), (6, 'not accepted', 'rejected name', '0000385'),
    (6, 'not accepted', 'synonym', '0000372'),
    (4, 'accepted', NULL, '0000383'), (4, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (4, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (4, 'not accepted', 'invalidly published, other', '0000008'),
    (4, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (4, 'not accepted', 'other, see comments', '0000369'), (4, 'not accepted', 'synonym', '0000372'),
    (3, 'accepted', NULL, '0000383'), (3, 'not accepted', 'homonym (illegitimate)', '0000016'),
    (3, 'not accepted', 'horticultural', '0000130'),
    (3, 'not accepted', 'invalidly published, nomen nudum', '0000379'),
    (3, 'not accepted', 'invalidly published, other', '0000008'), (3, 'not accepted', 'misapplied', '0000376'),
    (3, 'not accepted', 'orthographic variant (misspelling)', '0000375'),
    (3, 'not accepted', 'other, see comments', '0000369'), (3, 'not accepted', 'rejected name', '0000385'),
    (3, 'not accepted', 'superfluous renaming (illegitimate)', '0000015'), (3, 'not accepted', 'synonym', '0000372'))
SELECT tu.tsn, tu.kingdom_id, tu.name_usage, tu.unaccept_reason,
       'http://purl.obolibrary.org/obo/NOMEN_' || r.digits AS status
FROM taxonomic_units tu
LEFT JOIN rules r ON r.k = tu.kingdom_id AND r.usage = lower(rtrim(tu.name_usage))
                 AND r.reason IS NOT DISTINCT FROM lower(rtrim(tu.unaccept_reason))
