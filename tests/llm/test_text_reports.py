"""Infilling examples, source differences and quality rules against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from taxaflow.llm import jobs
from taxaflow.llm.infill import rearrange
from taxaflow.llm.quality_rules import RULES, Rule, Texts, by_rejection_per_cost, cascade
from taxaflow.llm.term_audit import sorted_places

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, term string"


def odd_texts():
    draw = random.Random(5)
    prose = lambda n: " ".join(f"{'wxyzÄé'[draw.randrange(6)]}{'abcdefghij' * draw.randrange(3)}{chr(97 + draw.randrange(9))}"
                               for _ in range(n))
    long = prose(40_000)
    texts = [None, "", " \n\t", "one", "a<P>b c", "AB ab\nAB ab\n \n\nAB ab", "x " * 30, "\x00é　字 字\r\n", "é",
             prose(60), prose(60).upper(), "| # ".join(prose(30).split()), long, long[:5000] * 2]
    texts += [prose(draw.randrange(200)) for _ in range(150)]
    return [(i * 7 - 20, text, ("en", "fr", None)[i % 3], ("s", "t", None, "", "u")[i * i % 5], None, "x")
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(spark, tmp_path_factory, request):
    """The folder of a documents table, and its rows; two of them are stored twice."""
    rows = odd_texts() if request.param == "odd" else []
    rows += rows[9:11]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    return str(root), rows


def collected(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infill_examples_equal_plain_cutting(spark, corpus):
    root, rows = corpus
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(sha(f"1:{doc_id}")[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        before, middle, after = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected.append((doc_id, len(tokens), "plain", None, None, sha(text), sha(text)))
        elif h[3] % 100 < 20:
            expected.append((doc_id, len(tokens), "spm", len(before), len(middle),
                             sha(f"<S>{after}<P>{before}<M>{middle}"), sha(text)))
        else:
            expected.append((doc_id, len(tokens), "psm", len(before), len(middle),
                             sha(f"<P>{before}<S>{after}<M>{middle}"), sha(text)))
    assert collected(jobs.infill_examples(spark, root)) == sorted(expected, key=repr)
    assert not rows or {row[2] for row in expected} == {"plain", "spm", "psm"}


def test_infill_of_one_text():
    assert rearrange("ab, c", (1, 3, 0, 50)) == (4, "psm", "<P>ab<S>c<M>, ", 2, 2)
    assert rearrange("ab, c", (4, 5, 0, 0)) == (4, "spm", "<S><P><M>ab, c", 0, 5)


def brute_divergence(rows, least_docs=10, top=10):
    groups, held = {}, {}
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term)
                 for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    result = []
    for lang in held:
        kept = {term for term, n in held[lang].items() if n >= least_docs}
        counts = {source: {t: own[t] for t in kept} for (of, source), own in groups.items() if of == lang}
        share = lambda own: {t: 1 + 10**9 * (n + 2) // (sum(own.values()) + 2 * len(kept)) for t, n in own.items()}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole = share({t: sum(own[t] for own in counts.values()) for t in kept})
        shares = {source: share(own) for source, own in counts.items()}
        for source, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(-apart(p[t], whole[t]), t) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return result


def test_pointers_are_sorted_by_whole_words():
    draw = random.Random(2)
    words = ["".join(draw.choice("abé") for _ in range(draw.choice((1, 2, 7, 8, 9, 17)))) for _ in range(3000)]
    words += ["a" * n for n in range(1, 40)] * 2
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    sizes = np.array([len(word.encode()) for word in words])
    starts = np.append(0, np.cumsum(sizes + 1)[:-1])
    in_order = sorted(word.encode() for word in words)
    expected = [bisect_left(in_order, word.encode()) for word in words]
    assert sorted_places(data, starts, starts + sizes).tolist() == expected


def test_source_differences_equal_brute_force(spark, corpus):
    root, rows = corpus
    expected = brute_divergence(rows)
    assert collected(jobs.source_differences(spark, root)) == sorted(expected, key=repr)
    assert not rows or {row[2] for row in expected} == {"pair", "term"}


def test_rule_statistics_equal_brute_force(spark, corpus):
    root, rows = corpus
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        split = lambda part: re.findall(r"[^\x20\x09-\x0D]+", part)
        words, lines = split(text), [line for line in text.split("\n") if split(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        hit = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words)))
    judged = jobs.rule_verdicts(spark, root)
    assert collected(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed")) == sorted(expected, key=repr)
    found = judged.collect()
    assert not any(row.kept and row.base_failed for row in found)
    assert all(row.kept == (row.rejected_by is None) for row in found)
    if rows:
        kept = {row.doc_id: row.kept for row in found}
        assert kept[rows[9][0]] and not kept[rows[10][0]] and not kept[rows[11][0]]


def test_order_of_rules_changes_no_verdict_and_saves_work():
    texts = pa.array([text or "" for _, text, *_ in odd_texts()])
    passed = [rule.rejects(Texts(texts)) for rule in RULES]
    for order in (RULES, RULES[::-1], by_rejection_per_cost(RULES, texts), by_rejection_per_cost(RULES, texts[:0])):
        assert sorted(order) == sorted(RULES)
        assert ((cascade(Texts(texts), order) >= 0) == sum(passed).astype(bool)).all()
    shown = []
    short = Rule("short", lambda texts: texts["n_words"] < 50)
    none = Rule("none", lambda texts: (shown.append(len(texts)), texts["n_dup_lines"] < 0)[1])
    assert by_rejection_per_cost((none, short), texts) == (short, none)
    shown.clear()
    cascade(Texts(texts), (short, none))
    assert shown == [(Texts(texts)["n_words"] >= 50).sum()]
