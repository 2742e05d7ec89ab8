"""What the corpus jobs return, against plain Python on small tables with odd rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from taxaflow.llm import jobs
from taxaflow.llm.fingerprints import with_next
from taxaflow.llm.sharding import assign_shards

DRAW = random.Random(12)
PROSE = [" ".join(DRAW.choice(("Red", "fish", "Über", "sea", "x-1", "a")) for _ in range(n)) for n in range(1, 60)]
TEXTS = [None, "", " \n", *PROSE, PROSE[-1], PROSE[-2] + " end", "é password=abcd1234 AKIA" + "A1" * 8 + " " + "0f" * 20,
         "TOKEN : 'abc' api_key=12345678 AKIASHORT", "sea " * 500]
DOCS = [(i * 3 + 5, text, "en", ("t", "s", None, "u")[i % 4] if i < 40 else "s") for i, text in enumerate(TEXTS)]
ITEMS = [("b2", PROSE[20]), ("b1", "RED, fish"), ("b3", None), ("b4", "!"), ("b5", PROSE[50][4:90])]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def found(frame):
    rows = frame.collect()
    assert len(rows) == len(DOCS)
    return {row.doc_id: row for row in rows}


def test_benchmark_hits(spark, root):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {(item, tuple(words[at : at + 10])) for item, text in ITEMS if (words := split(text))
               for at in range(max(1, len(words) - 9))}
    got = found(jobs.benchmark_hits(spark, root))
    for doc_id, text, *_ in DOCS:
        words, hit, items = split(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    items.add(item)
        assert tuple(got[doc_id])[:6] == (doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_source_mix_targets(spark, root):
    sizes = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, *_ in DOCS}
    own = Counter()
    for doc_id, *_, source in DOCS:
        own[source] += sizes[doc_id]
    weights = dict(zip(sorted(own, key=lambda source: (source is None, source)), (5, 2, 1, 5)))
    target, free = {}, set(own)
    while True:
        left = sum(own.values()) - sum(target.values())
        share = {source: left * weights[source] / sum(weights[s] for s in free) for source in free}
        if not (over := {source for source in free if share[source] > 3 * own[source]}):
            target |= share
            break
        target |= {source: 3 * own[source] for source in over}
        free -= over
    got, taken = found(jobs.source_mix(spark, root)), Counter()
    for doc_id, *_, source in DOCS:
        row = got[doc_id]
        assert (row.size, row.source_size) == (sizes[doc_id], own[source]) and row.target == pytest.approx(target[source])
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[source] - target[source]) <= 500 + 0.02 * target[source] for source in own)


def test_secret_spans(spark, root):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = found(jobs.secret_spans(spark, root))
    for doc_id, text, *_ in DOCS:
        spans = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        counts = Counter(kind for kind, *_ in spans)
        listed = ",".join(":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1]))
        row = got[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in ("assign", "access", "hex"))
        assert row.base_sha256 == sha(listed) and set(listed.split(",")) <= set(row.spans.split(","))


def test_fingerprints_of_edited_texts(spark, root):
    got = found(jobs.document_fingerprints(spark, root))
    down = sorted(((doc_id, text or "") for doc_id, text, *_ in DOCS), reverse=True)
    for (doc_id, text), (_, after) in zip(down, down[1:] + down[:1]):
        third = len(text) // 3
        row, edited = got[doc_id], text[: len(text) - third] + after[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert (row.fingerprint == row.edited_fingerprint and row.near_edited == 1) or text != edited
    assert len({row.fingerprint for row in got.values()}) > 50


def test_document_shards(spark, root):
    got = found(jobs.document_shards(spark, root))
    slots = {}
    for doc_id, text, *_ in DOCS:
        row, content = got[doc_id], (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(content) + 16, zlib.crc32(content), "key")
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_text_likelihoods_by_word_counts(spark, root):
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), word)
                          for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(token for doc_id, text, *_ in DOCS if not held_out(doc_id) for token in split(text))
    n, got = sum(counts.values()), found(jobs.text_likelihoods(spark, root))
    for doc_id, text, *_ in DOCS:
        tokens, row = split(text), got[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out(doc_id), len(tokens), sum(counts[token] > 0 for token in tokens), n)
        assert row.base_score == pytest.approx(sum(log10((counts[token] + 1) / (n + len(counts) + 1)) for token in tokens))
        assert row.score < 0


def test_rows_without_an_id_are_spread(spark):
    rows = [(None, f"text {i}", i) for i in range(400)] + [(i, f"own {i}", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    placed = assign_shards(docs, 3).collect()
    assert len({row.shard for row in placed if row.doc_id is None}) == 1
    for shard in range(3):
        own = sorted(row.slot for row in placed if row.shard == shard)
        assert own == list(range(len(own)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        after = with_next(docs.drop("n_chars"), {"kept": F.col("text")}).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {row.doc_id: row.next.kept for row in after if row.doc_id is not None} == {
        i: f"own {(i - 1) % 40}" for i in range(40)}
    lone = Counter(row.task for row in after if row.doc_id is None)
    assert sum(lone.values()) == 400 and max(lone.values()) < 100
