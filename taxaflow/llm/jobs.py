"""The corpus operators over a folder of Parquet tables, one function per job.

Every function takes (spark, root) and reads its whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from taxaflow.llm import class_lm, quality
from taxaflow.llm.decontaminate import contamination
from taxaflow.llm.fingerprints import as_text, likeness, winnow, with_next
from taxaflow.llm.infill import fill_in_middle, restored
from taxaflow.llm.mixing import mix
from taxaflow.llm.near_dedup import near_duplicates
from taxaflow.llm.quality_rules import judge
from taxaflow.llm.secret_scan import scan_secrets
from taxaflow.llm.sharding import assign_shards, jump_hash
from taxaflow.llm.term_audit import source_divergence
from taxaflow.llm.warc import read_archive, resolve_revisits, write_archive
from taxaflow.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they hit."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 takes."""
    taken = mix(_table(spark, root, "documents"), (5, 2, 1), 3)
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle=3, similarity=0.85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 40 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        jump_hash(F.col("doc_id"), 41).alias("grown_shard"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose last third is replaced
    by the start of the next document, and how alike they and the next document are."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, {"text": F.col("text"), "kept": winnow(F.col("text"))})
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = paired.select("*", F.concat(
        F.substring("text", F.lit(1), n_chars - third),
        F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), third)).alias("edited"))
    return edited.withColumn("edited_kept", winnow(F.col("edited"))).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"), as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        F.coalesce(likeness(F.col("kept"), F.col("next.kept")), F.lit(0.0)).alias("near_next"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans as kind:start:end, and for each value
    in a credential's place how hard it is to guess, as start:end:logarithm."""
    found = scan_secrets(_table(spark, root, "documents"))
    base = F.filter("spans", lambda span: span.kind != "guess")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.array_join(F.transform("ratings", lambda one: F.concat_ws(
                            ":", one.start, one.end, F.format_number(one.log_guesses, 1))), ",").alias("ratings"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files with equal payloads stored once, and read them back."""
    path = scratch_path(spark, "warc")
    write_archive(_table(spark, root, "pages"), path)
    return resolve_revisits(read_archive(spark, path, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page").alias("refers_to"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document by rules learnt from the labelled ones."""
    docs = _table(spark, root, "documents")
    model = quality.fit_rules(quality.labelled_sample(docs, _table(spark, root, "labels")))
    return quality.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a class-based model and word counts."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = class_lm.fit(docs.where(~class_lm.held_out("doc_id")))
    return class_lm.score(docs, model).select(
        "doc_id", class_lm.held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, and the texts rebuilt from them."""
    made = fill_in_middle(_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the terms typical of each."""
    return source_divergence(_table(spark, root, "documents"), least_docs=10, top=10)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it passes all quality rules."""
    judged = judge(_table(spark, root, "documents"),
                   reported=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed)
