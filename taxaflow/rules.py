"""Fixed values of the checklist conversion, kept as data so that every job can
take them as parameters.

These values must equal the conversion's published behaviour: the record-page
address, the excluded id, the artifact reasons, the kingdom-to-code map and the
66 name status rules.
"""

from __future__ import annotations

# Address of a name's single-record page at the source database; the name id is
# appended in decimal.
RECORD_LINK_PREFIX = (
    "https://www.itis.gov/servlet/SingleRpt/SingleRpt?search_topic=TSN&search_value=")

# Folder-name prefix of a source release; six digits MMDDYY follow it.
RELEASE_DIR_PREFIX = "itisMySQL"

# Reasons that mark a name as a database artifact, compared loosely.
ARTIFACT_REASONS = ("unavailable, database artifact", "database artifact")

# Usages that make a name accepted, compared loosely.
ACCEPTED_USAGES = ("valid", "accepted")

# Name ids left out of the Distribution table.
DISTRIBUTION_EXCLUDED_IDS = (180092,)

# Nomenclatural code by kingdom id.
CODE_BY_KINGDOM = {
    1: "bacterial",
    2: "zoological",
    3: "botanical",
    4: "botanical",
    5: "zoological",
    6: "botanical",
    7: "bacterial",
}

# Rank ids used by the name rules and the tree reports.
SPECIES_RANK_ID = 220      # names at or below this rank carry epithets
SUBGENUS_RANK_ID = 190
GENUS_RANK_ID = 180
SUBGENUS_RANK_NAME = "subgenus"

# Ranks reported by the classification path, as (column prefix, rank id).
CLASSIFICATION_RANKS = (
    ("kingdom", 10),
    ("phylum", 30),
    ("class", 60),
    ("order", 100),
    ("family", 140),
    ("genus", 180),
)

# Prefix of a nomenclatural status term; seven digits follow it.
STATUS_URI_PREFIX = "http://purl.obolibrary.org/obo/NOMEN_"

# Name status rules: (kingdom_id, name_usage, unaccept_reason or None, term digits).
# A name whose loose (usage, reason) and kingdom match a rule gets that status;
# any other combination gets none.
STATUS_RULES: tuple[tuple[int, str, str | None, str], ...] = (
    (5, "valid", None, "0000224"),
    (5, "invalid", "homonym & junior synonym", "0000287"),
    (5, "invalid", "junior homonym", "0000289"),
    (5, "invalid", "junior synonym", "0000276"),
    (5, "invalid", "misapplied", "0000274"),
    (5, "invalid", "nomen dubium", "0000225"),
    (5, "invalid", "nomen oblitum", "0000284"),
    (5, "invalid", "original name/combination", "0000132"),
    (5, "invalid", "other, see comments", "0000272"),
    (5, "invalid", "subsequent name/combination", "0000131"),
    (5, "invalid", "unavailable, database artifact", "0000028"),
    (5, "invalid", "unavailable, incorrect orig. spelling", "0000044"),
    (5, "invalid", "unavailable, literature misspelling", "0000275"),
    (5, "invalid", "unavailable, nomen nudum", "0000174"),
    (5, "invalid", "unavailable, other", "0000168"),
    (5, "invalid", "unavailable, suppressed by ruling", "0000219"),
    (5, "invalid", "unjustified emendation", "0000278"),
    (5, "invalid", "unnecessary replacement", "0000279"),
    (5, "invalid", "unspecified in provided data", "0000272"),
    (2, "valid", None, "0000224"),
    (2, "invalid", "junior synonym", "0000276"),
    (2, "invalid", "original name/combination", "0000132"),
    (2, "invalid", "other, see comments", "0000272"),
    (2, "invalid", "subsequent name/combination", "0000131"),
    (2, "invalid", "unavailable, nomen nudum", "0000174"),
    (7, "valid", None, "0000081"),
    (7, "invalid", "junior synonym", "0000096"),
    (7, "invalid", "original name/combination", "0000132"),
    (7, "invalid", "subsequent name/combination", "0000135"),
    (7, "invalid", "unavailable, literature misspelling", "0000099"),
    (7, "invalid", "unavailable, other", "0000083"),
    (7, "invalid", "unavailable, suppressed by ruling", "0000104"),
    (1, "valid", None, "0000081"),
    (1, "invalid", "junior synonym", "0000096"),
    (1, "invalid", "original name/combination", "0000132"),
    (1, "invalid", "other, see comments", "0000093"),
    (1, "invalid", "subsequent name/combination", "0000135"),
    (1, "invalid", "unavailable, other", "0000083"),
    (1, "invalid", "unavailable, suppressed by ruling", "0000104"),
    (1, "invalid", "unspecified in provided data", "0000093"),
    (6, "accepted", None, "0000383"),
    (6, "not accepted", "homonym (illegitimate)", "0000016"),
    (6, "not accepted", "invalidly published, nomen nudum", "0000379"),
    (6, "not accepted", "invalidly published, other", "0000008"),
    (6, "not accepted", "orthographic variant (misspelling)", "0000375"),
    (6, "not accepted", "other, see comments", "0000369"),
    (6, "not accepted", "rejected name", "0000385"),
    (6, "not accepted", "synonym", "0000372"),
    (4, "accepted", None, "0000383"),
    (4, "not accepted", "homonym (illegitimate)", "0000016"),
    (4, "not accepted", "invalidly published, nomen nudum", "0000379"),
    (4, "not accepted", "invalidly published, other", "0000008"),
    (4, "not accepted", "orthographic variant (misspelling)", "0000375"),
    (4, "not accepted", "other, see comments", "0000369"),
    (4, "not accepted", "synonym", "0000372"),
    (3, "accepted", None, "0000383"),
    (3, "not accepted", "homonym (illegitimate)", "0000016"),
    (3, "not accepted", "horticultural", "0000130"),
    (3, "not accepted", "invalidly published, nomen nudum", "0000379"),
    (3, "not accepted", "invalidly published, other", "0000008"),
    (3, "not accepted", "misapplied", "0000376"),
    (3, "not accepted", "orthographic variant (misspelling)", "0000375"),
    (3, "not accepted", "other, see comments", "0000369"),
    (3, "not accepted", "rejected name", "0000385"),
    (3, "not accepted", "superfluous renaming (illegitimate)", "0000015"),
    (3, "not accepted", "synonym", "0000372"),
)
