"""The corpus operators on small rows against brute force, round trips and held-out rows.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import gzip
import random
import zlib
from math import log10

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxaflow.llm import class_lm, near_dedup, quality
from taxaflow.llm.components import connected_components
from taxaflow.llm.decontaminate import contamination
from taxaflow.llm.fingerprints import GRAM, WINDOW, as_text, likeness, next_lower, winnow, with_next
from taxaflow.llm.mixing import mix, mixed_documents
from taxaflow.llm.near_dedup import near_duplicates
from taxaflow.llm.secret_scan import log_guesses, scan_secrets, word_prices
from taxaflow.llm.sharding import assign_shards, jump_hash
from taxaflow.llm.token_rollup import commit_batch, token_totals
from taxaflow.llm.warc import read_archive, resolve_revisits, write_archive
from taxaflow.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node string"


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def prose(n, seed, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, blank, long and repeated texts, and clashing column names."""
    texts = [None, "", " \n", "one", "One", prose(40, 1), prose(40, 1), prose(20_000, 2), "ü" * 50_000]
    rows = [(i, text, None, "s" if i % 2 else None, None, "x", "y") for i, text in enumerate(texts)]
    return table(spark, [*rows, rows[5], (None, texts[5], "en", "s", 1, "x", "y"), (None, None, None, None, None, None, None)], SCHEMA)


def brute_groups(texts, size, similarity):
    sets = {}
    for i, text in texts:
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 300])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    draw, texts = random.Random(3), []
    for family in range(3):
        base = prose(120, family).split()
        for _ in range(25):
            edited = list(base)
            for _ in range(draw.randrange(8)):
                edited[draw.randrange(len(edited))] = f"e{draw.random()}"
            texts.append((len(texts) * 3, " ".join(edited)))
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts), 3, 0.85).collect()}
    assert found == brute_groups(texts, 3, 0.85)


def test_near_duplicates_of_ids_with_blank_rows(spark):
    texts = [(1, prose(60, 1)), (1, None), (1, " "), (2, prose(60, 1) + " end"), (2, None), (3, None)]
    for order in (texts, texts[::-1]):
        found = near_duplicates(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), 3, 0.85).collect()
        assert sorted((r.doc_id, r.n_shingles > 0, r.component_id) for r in found) == [
            (1, False, 1), (1, False, 1), (1, True, 1), (2, False, 2), (2, True, 1), (3, False, 3)]


def test_pipeline_keeps_one_row_of_each_group(spark):
    rows = [(7, prose(60, 1)), (7, prose(60, 1)), (3, prose(60, 1)), (None, prose(60, 1)),
            (None, prose(60, 2)), (None, prose(60, 2)), (7, prose(60, 3))]
    kept = corpus_pipeline.keep_distinct(spark, table(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[2], rows[4], rows[6]} and len(kept) == 3


def test_connected_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(7, None)]
    found = {r.node: r.component for r in connected_components(table(spark, edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}}


def test_contamination_finds_whole_windows_only(spark):
    item, short = prose(30, 5), "Tiny item"
    words = item.split()
    docs = [(1, "a! " + item.upper() + " z"), (2, " ".join(words[3:13])), (3, " ".join(words[3:12])),
            (4, "a tiny, ITEM b tiny"), (5, None), (6, "")]
    items = table(spark, [(10, item), (9, item), (11, short), (12, None), (None, short)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(table(spark, docs), items).collect()}
    assert found == {1: (32, 30, ["10", "9"]), 2: (10, 10, ["10", "9"]), 3: (9, 0, []), 4: (5, 2, ["11"]),
                     5: (0, 0, []), 6: (0, 0, [])}


def test_pipeline_removes_exactly_the_contaminated_rows(spark, tmp_path):
    item = prose(20, 5)
    table(spark, [(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "x " + item), (None, prose(30, 6)), (4, item), (4, prose(30, 7))]
    kept = corpus_pipeline.keep_uncontaminated(spark, table(spark, rows), str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {rows[1], rows[3]} and len(kept) == 2


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = [(i, prose(5 + i % 60, i), "abc"[min(i % 5, 2)]) for i in range(600)]
    frame = table(spark, docs, "doc_id long, text string, source string")
    found = mix(frame).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) / own[0].target - 1) < 0.02
        assert all(0 <= r.copies <= 3 for r in own)
    assert {(r.doc_id, r.copies) for r in found} == {(r.doc_id, r.copies) for r in mix(frame.repartition(7)).collect()}
    assert mixed_documents(frame).count() == sum(r.copies for r in found)


def test_mix_lists_documents_of_sources_without_words(spark):
    blank = [(1, None, "a"), (2, "", "a"), (3, " \n", None)]
    for docs in (blank, [*blank, (4, "some words", "b")]):
        found = mix(table(spark, docs, "doc_id long, text string, source string")).collect()
        assert sorted(r.doc_id for r in found) == [row[0] for row in docs]
        assert all(r.copies == 0 for r in found if r.doc_id < 4)


def test_shards_are_gapless_and_grow_by_moves_to_the_new_one(spark):
    rows = assign_shards(spark.range(5000).withColumnRenamed("id", "doc_id"), 7).withColumn(
        "grown", jump_hash(F.col("doc_id"), 8)).collect()
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    moved = [r for r in rows if r.grown != r.shard]
    assert {r.grown for r in moved} == {7} and abs(len(moved) / 5000 - 1 / 8) < 0.03


def test_winnowing_keeps_a_hash_of_every_shared_passage(spark):
    passage = prose(12, 9)
    docs = [(i, f"{prose(30, i + 20, 10**9)} {passage} {prose(30, i + 50, 10**9)}") for i in range(8)]
    kept = table(spark, docs).select("doc_id", winnow(F.col("text")).alias("kept"))
    pairs = kept.alias("a").join(kept.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        likeness(F.col("a.kept"), F.col("b.kept")).alias("near")).collect()
    assert len(pairs) == 28 and all(0 < r.near < 1 for r in pairs)
    assert kept.select(likeness(F.col("kept"), F.col("kept")).alias("same")).distinct().collect() == [(1.0,)]
    assert all(":" in r[0] for r in kept.select(as_text(F.col("kept"))).collect())


def test_winnowing_finds_passages_at_any_offset_without_spaces(spark):
    draw = random.Random(8)
    signs = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(n))
    passage = signs(GRAM + WINDOW - 1)
    docs = [(i, signs(40 + i) + passage + signs(30)) for i in range(5)]
    kept = table(spark, docs).select("doc_id", winnow(F.col("text")).alias("kept"))
    pairs = kept.alias("a").join(kept.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        likeness(F.col("a.kept"), F.col("b.kept")).alias("near")).collect()
    assert len(pairs) == 10 and all(r.near > 0 for r in pairs)


def test_next_lower_id_over_sparse_ids(spark):
    ids = sorted({random.Random(1).randrange(2**60) for _ in range(50)} | {5, 6, 2**18, 2**18 + 1})
    found = {r.key: r.next for r in next_lower(spark.createDataFrame([(i,) for i in ids], "key long")).collect()}
    assert found == dict(zip(ids, [None, *ids]))
    docs = table(spark, [(i, str(i)) for i in ids])
    after = {r.doc_id: r.next.text for r in with_next(docs, {"text": F.col("text")}).collect()}
    assert after == {i: str(j) for i, j in zip(ids, [ids[-1], *ids])}


def test_archives_round_trip_and_revisits_resolve(spark):
    same, small = "<p>é\r\n\r\nWARC/1.1</p>" * 100, "<p>small</p>"
    rows = [(1, "http://a/ b", same), (2, None, same), (3, "u", same), (4, "u", small), (5, "u", small), (6, "u", None)]
    path = scratch_path(spark, "test-warc")
    write_archive(table(spark, rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in resolve_revisits(read_archive(spark, path)).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: html or "" for i, _, html in rows}
    assert {i: r.original_page for i, r in found.items() if r.record_type == "revisit"} == {1: 3, 2: 3}


def test_captures_of_one_page_keep_their_own_payloads(spark):
    one, two = "<p>one</p>" * 200, "<p>two</p>" * 200
    rows = [(9, "u", one), (9, "u", two), (3, "v", one), (4, "w", two), (4, "w", two)]
    path = scratch_path(spark, "test-warc")
    write_archive(table(spark, rows, "page_id long, url string, html string"), path)
    found = resolve_revisits(read_archive(spark, path)).collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in found) == sorted((i, html) for i, _, html in rows)
    write_archive(table(spark, [], "page_id long, url string, html string"), path + "-empty")
    assert resolve_revisits(read_archive(spark, path + "-empty")).collect() == []


def test_plain_and_gzipped_archives_read_alike(spark, tmp_path):
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nPage-ID: 7\r\nContent-Length: 21\r\n\r\n"
              b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "small.warc.gz").write_bytes(gzip.compress(record) * 2)
    found = read_archive(spark, str(tmp_path)).collect()
    assert [(r.record_id, r.page_id, r.payload_bytes, bytes(r.payload)) for r in found] == [("<urn:a>", 7, 2, b"\r\n")] * 4


def test_each_archive_record_is_a_gzip_member(spark):
    """Made-up pages, one of them longer than the 16 MB from which on a member can end in any byte."""
    html = {1: "é" * 9_000_000, 2: "b" * 3000, 3: None, 4: "d" * 3000, 5: "e" * 10}
    path = scratch_path(spark, "test-warc")
    pages = table(spark, [(n, "u", text) for n, text in html.items()], "page_id long, url string, html string")
    write_archive(pages.coalesce(1).sortWithinPartitions("page_id"), path, file_bytes=4000)
    assert {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, path).collect()} == {
        n: text or "" for n, text in html.items()}
    records = []
    for file in spark.read.format("binaryFile").load(path).collect():
        rest, found = bytes(file.content), []
        while rest:
            member = zlib.decompressobj(wbits=31)
            found.append(member.decompress(rest))
            rest = member.unused_data
        assert sum(map(len, found[:-1])) < 4000 or found[-1] == b""
        records += filter(None, found)
    assert len(records) == 5 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_guess_costs_and_spans(spark):
    assert log_guesses("password2024") < log_guesses("qwertyuiop11") < log_guesses("xK9$vTq2#LmZ")
    assert log_guesses("aaaaaaaaaaaaaaaa") < 3 and log_guesses("") == 0
    text = "é password=abcd1234 pwd: xK9$vTq2#LmZ pwd: password1 AKIA" + "A1" * 8 + " " + "0f" * 20 + " token=short"
    known = spark.createDataFrame([("password", 0.3)], "word string, price double")
    found = scan_secrets(table(spark, [(1, text)]), 10, known).first()
    assert [(kind, text[a:b]) for kind, a, b in found.spans] == [
        ("assign", "password=abcd1234"), ("guess", "xK9$vTq2#LmZ"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 20)]
    assert [text[a:b] for a, b, _ in found.ratings] == ["abcd1234", "xK9$vTq2#LmZ", "password1"]


def test_guess_costs_are_those_of_the_cheapest_segmentation():
    words = {"pass": 0.5, "as": 0.9, "admin": 0.7, "sad": 1.1}
    near = lambda a, b: a != b and {a, b} in ({"a", "s"}, {"s", "d"}, {"a", "w"}, {"s", "w"}, {"d", "w"})

    def piece(part):
        size = 10 if part.isdigit() else 26
        costs = [log10(size)] if len(part) == 1 else []
        if len(part) > 2 and len(set(part)) == 1:
            costs.append(log10(size * len(part)))
        if len(part) > 2 and all(near(*two) for two in zip(part, part[1:])):
            costs.append(log10(47 * len(part)) + 0.3 * (len(part) - 1))
        return min([*costs, words.get(part, 99), 99])

    def cheapest(value):
        return min((piece(value[:n]) + cheapest(value[n:]) for n in range(1, len(value) + 1)), default=0)

    draw = random.Random(1)
    values = ["passsssssss", "adminnnnnnn", *("".join(draw.choice("asdwp7") for _ in range(9)) for _ in range(60))]
    assert [log_guesses(value, words) for value in values] == pytest.approx([cheapest(value) for value in values])


def test_words_of_the_corpus_are_easy_to_guess(spark):
    # Made-up prose and made-up credentials; the second one stands in two documents.
    prose = ["Login fails if the password is incorrect.", "An incorrect link was generated here",
             "the token is generated. Then an incorrect, generated link follows", "password is qzxvkjwpyhg", "password is qzxvkjwpyhg"]
    docs = table(spark, list(enumerate(prose)))
    known = {row.word for row in word_prices(docs).collect()}
    assert "generated" in known and "qzxvkjwpyhg" not in known
    found = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert {i: [span.kind for span in r.spans] for i, r in found.items()} == {0: [], 1: [], 2: [], 3: ["guess"], 4: ["guess"]}
    assert {i: len(r.ratings) for i, r in found.items()} == {0: 1, 1: 0, 2: 1, 3: 1, 4: 1}


def test_rules_tell_held_out_junk_from_prose(spark):
    junk = lambda i: prose(50, i).replace(" ", "%% ").upper()
    rows = [(i, prose(50 + i % 9, i) + "." if i % 3 else junk(i), int(i % 3 > 0)) for i in range(400)]
    docs = table(spark, rows, "doc_id long, text string, quality int")
    model = quality.fit_rules(quality.labelled_sample(docs, docs))
    scored = quality.with_score(docs, model).where(quality.held_out("doc_id")).collect()
    assert scored and all((r.score >= 0.5) == bool(r.quality) for r in scored)


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    draw = random.Random(4)
    tongue = lambda i: " ".join(f"{'ab'[i % 2]}{draw.randrange(40)}" for _ in range(60))
    docs = table(spark, [(i, tongue(i)) for i in range(400)])
    model = class_lm.fit(docs.where("doc_id >= 50"), classes=4)
    rows = class_lm.score(docs.where("doc_id < 50"), model).collect()
    assert all(r.score > r.base_score and r.n_tokens == r.n_known == 61 for r in rows)


def test_words_outside_the_exchange_learn_the_class_of_their_neighbours(spark, monkeypatch):
    # Each rare word stands among the words of one tongue, sometimes next to another rare one.
    monkeypatch.setattr(class_lm, "CLUSTERED", 200)
    monkeypatch.setattr(class_lm, "FREQUENT", 500)
    draw, texts = random.Random(6), []
    for i in range(600):
        tongue = "ab"[i % 2]
        words = [f"{tongue}{draw.randrange(20)}" for _ in range(30)]
        words[9] = f"{tongue}rare{i // 2 % 60}"
        words[19:21] = f"{tongue}rare{i // 2 % 50}", f"{tongue}mid{i // 2 % 5}"
        words[24:26] = f"{tongue}rare{i // 2 % 40}", f"{tongue}rare{i // 2 % 30}"
        texts.append((i, " ".join(words)))
    model = class_lm.fit(table(spark, texts), classes=3)
    assert model.table.count() > 60 and model.table.agg(F.max("class")).first()[0] < 3
    lead = {tongue: " ".join(f"{tongue}{i}" for i in range(8)) for tongue in "ab"}
    tries = [(0, f"{lead['a']} arare3 {lead['a']}"), (1, f"{lead['a']} brare3 {lead['a']}"),
             (2, f"{lead['a']} arare3 arare4"), (3, f"{lead['a']} brare3 brare4")]
    found = {r.doc_id: r for r in class_lm.score(table(spark, tries), model).collect()}
    assert all(r.n_known == r.n_tokens for r in found.values())
    assert found[0].score > found[1].score + 1 and found[2].score > found[3].score + 1
    # The classes' counts cover every token once.
    assert model.room.sum() == model.n + model.distinct + 3


def test_rollup_adds_deltas_and_replays_batches(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    import base64
    ranks.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)))
    rows = [("insert", "s", "en", "abc"), ("insert", "s", "en", None), ("insert", None, "en", "é")]
    feed = lambda rows: table(spark, rows, "change string, source string, lang string, text string")
    path = scratch_path(spark, "test-rollup")
    for _ in range(2):
        commit_batch(feed(rows), path, "1", str(ranks), "bytes")
    commit_batch(feed([("delete", "s", "en", "abc"), ("insert", "s", "en", "ab"), ("delete", None, "en", "é")]),
                 path, "2", str(ranks), "bytes")
    assert [tuple(r) for r in token_totals(spark, path).collect()] == [("s", "en", "bytes", 2, 2)]
    # A batch that is empty when it is committed again takes its old sums away.
    commit_batch(feed([]), path, "2", str(ranks), "bytes")
    assert {tuple(r) for r in token_totals(spark, path).collect()} == {("s", "en", "bytes", 2, 3), (None, "en", "bytes", 1, 2)}
    commit_batch(feed([]), path, "1", str(ranks), "bytes")
    assert token_totals(spark, path).collect() == []


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, odd_docs, empty):
    docs = odd_docs.limit(0) if empty else odd_docs
    n = 0 if empty else 12
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    model = quality.fit_rules(docs.select("text", F.lit(1).alias("label")))
    lm = class_lm.fit(docs)
    for result in (near_duplicates(docs), contamination(docs, items), assign_shards(docs, 3), scan_secrets(docs),
                   quality.with_score(docs, model), class_lm.score(docs, lm),
                   with_next(docs.select("doc_id", "text"), {"kept": winnow(F.col("text"))})):
        assert len(result.collect()) == n
    assert sum(r.rows for r in mix(docs).collect()) == n
    assert set(mixed_documents(docs).columns) == set(docs.columns)
