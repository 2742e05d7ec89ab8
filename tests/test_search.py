"""Word search and names in texts against plain Python, on made-up entries and texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from taxaflow.plans.search import find_names, search, write_index
from taxaflow.session import scratch_path


def test_search_ranks_like_the_plain_formula(spark):
    draw = random.Random(2)
    words = ["red", "Red", "beetle", "Käfer", "x1", "marine", "reef", "orquídea", "ʻōhiʻa"]
    entries = [("ab"[i % 2], i // 3, draw.choice(" -(").join(draw.choices(words, k=draw.randrange(7)))) for i in range(300)]
    entries += [("a", 1, None), ("a", 1, "--"), entries[5], entries[5]]
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    known = [(kind, key, text, Counter(split(text))) for kind, key, text in entries if split(text)]
    mean = sum(sum(own.values()) for *_, own in known) / len(known)
    expected = []
    for asked in ("Red beetle", "ORQUÍDEA red red", "nothing", ""):
        scored = []
        for kind, key, text, own in known:
            score = 0
            for word in dict.fromkeys(split(asked)):
                n = sum(word in other for *_, other in known)
                f, w = own[word], sum(own.values())
                score += math.log(1 + (len(known) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * w / mean)
            if score:
                scored.append((-round(score, 6), kind, key, text))
        expected += [(asked, place, kind, key, text, -score) for place, (score, kind, key, text) in enumerate(sorted(scored)[:10], 1)]
    path = scratch_path(spark, "test-index")
    write_index(spark.createDataFrame(entries, "kind STRING, ID BIGINT, text STRING").repartition(3), path)
    got = search(spark, path, ["Red beetle", "ORQUÍDEA red red", "nothing", ""], ("kind", "ID", "text"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) == 20


def test_names_in_texts(spark):
    draw = random.Random(4)
    parts = ["Aus", "bus", "aus", "cus", "(Bus)", "Ä."]
    names = [(i, " ".join(draw.choices(parts, k=draw.choice((1, 2, 2, 3, 4))))) for i in range(25)]
    names += [(90, names[0][1]), (91, " "), (92, "Aus  bus"), (93, "Aus, bus")]
    texts = [(i, "".join(word + draw.choice((" ", ", ", "\n", "\t ")) for word in draw.choices(parts, k=i * 3))) for i in range(20)]
    texts += [(50, None), (51, "")]
    split = lambda text: [word for word in re.split(r"[ \t\n,]", text or "") if word]
    known = {}
    for tsn, name in names:
        known.setdefault(tuple(split(name)), []).append(tsn)
    known.pop((), None)
    expected = []
    for key, text in texts:
        words = split(text)
        met = [(a, b) for a in range(len(words)) for b in range(a + 1, len(words) + 1) if tuple(words[a:b]) in known]
        expected += [(key, a + 1, " ".join(words[a:b]), known[tuple(words[a:b])]) for a, b in met
                     if not any(c <= a and b <= d and (c, d) != (a, b) for c, d in met)]
    got = find_names(spark.createDataFrame(texts, "doc BIGINT, text STRING"),
                     spark.createDataFrame(names, "tsn BIGINT, complete_name STRING"), "doc").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected
