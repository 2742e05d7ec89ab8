"""Records entered twice, on made-up records."""

from __future__ import annotations

import random

from taxaflow.plans.linkage import PUBLICATION_DETAILS, duplicate_publications


def test_second_entries_are_found(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghik", k=6))
    journals, rows = [word() for _ in range(5)], []
    for i in range(1, 401):
        title = " ".join(word() for _ in range(draw.randrange(2, 9)))
        row = [i, title, f"{word()}, A. & {word()}, B." if i % 9 else None, draw.choice(journals), f"19{i % 90 + 10}-01-02",
               f"19{draw.randrange(10, 99)}-0{draw.randrange(1, 9)}-11" if i % 7 else None, draw.choice(("X", "Y", None)), "", f"{i}-{i + 9}", None]
        rows.append(row)
        if i % 8 == 0:
            rows.append([-i, title.rsplit(" ", 1)[0].upper(), row[2] and row[2].split(",")[0], *row[3:4], None, *row[5:8],
                         row[8] if i % 16 else None, "note"])
    schema = "publication_id BIGINT, " + ", ".join(f"{name} STRING" for name in PUBLICATION_DETAILS)
    got = duplicate_publications(spark.createDataFrame(rows, schema)).collect()
    expected = {(-i, i) for i in range(8, 401, 8)}
    found = {(row.publication_id_1, row.publication_id_2) for row in got}
    assert len(found & expected) >= 0.9 * len(expected) and len(found & expected) >= 0.9 * len(found) and len(got) == len(found)
    assert all(0.5 < row.probability <= 1 for row in got)
    assert duplicate_publications(spark.createDataFrame([], schema)).collect() == []
