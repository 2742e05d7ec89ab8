"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Values that stand where credentials do are rated by the number of guesses an attacker
would need. A value is cut into the cheapest sequence of known words, dates, repeated
characters, keyboard walks and single characters; dynamic programming finds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taxaflow.llm.components import settle

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A word for a credential, then a colon, an equals sign or "is", then its value.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key)"""
    r"""["']?(?:\s*[:=]\s*|\s+is\s+)["'<]?([^\s"'<>]{8,})""", re.I | re.A)

#: Shorter words would turn up in random characters by chance.
SHORTEST, LONGEST = 3, 32
_WORD = re.compile(rf"\b[^\W\d_]{{{SHORTEST},{LONGEST}}}\b")
_LETTERS = re.compile(r"[^\W\d_]+")

#: Frequent parts of passwords, the most frequent first. Prose has few of them.
COMMON_WORDS = (
    "password", "pass", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "love",
    "secret", "hello", "sunshine", "princess", "football", "baseball", "shadow", "user", "test", "guest",
    "root", "default", "change", "changeme", "example", "summer", "winter", "spring", "autumn", "company",
    "token", "key", "server", "database", "demo", "temp", "public", "private", "home", "work")
#: Decimal logarithm of the guesses for each of them.
COMMON = {word: log10(rank) for rank, word in enumerate(COMMON_WORDS, 2)}

#: A longer repeat or keyboard walk is guessed as several, which keeps long values cheap to rate.
RUN = 64

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])(?:[-/.]?(?:[0-2]\d|3[01]))?)?"
                   r"|(?:[0-2]\d|3[01])[-/.]?(?:0\d|1[0-2])[-/.]?(?:19|20)\d\d")
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {key: (row, at) for row, keys in enumerate(_ROWS) for at, key in enumerate(keys)}


def _next_to(a: str, b: str) -> bool:
    (row, at), (other, to) = _KEYS.get(a, (-9, 0)), _KEYS.get(b, (99, 0))
    return a != b and abs(row - other) <= 1 and abs(at - to) <= 1


def _class_size(char: str) -> int:
    """How many characters there are of this kind."""
    return 10 if char.isdigit() else 26 if char.isalpha() else 33


def log_guesses(value: str, words: Mapping[str, float] = COMMON) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation needs.

    `words` has the logarithm for each known word, which doubles if it has capitals. A date
    costs the days of 200 years; a repeat its length times one character; a keyboard walk its
    start and a turn for each step; any other character one of its class. Repeats and walks
    have 3 to RUN characters and may start and end anywhere in a run. The time grows with
    the length of the value alone.
    """
    longest = max(map(len, words), default=0)
    low = value.lower()
    best = [0.0] * (len(value) + 1)
    dates = {}
    for at in range(len(value)):
        if found := _DATE.match(value, at):
            dates.setdefault(found.end(), []).append(at)
    same = walk = 0
    for end in range(1, len(value) + 1):
        size = _class_size(value[end - 1])
        options = [best[end - 1] + log10(size)]
        if end > 1:
            same = same if low[end - 1] == low[end - 2] else end - 1
            walk = walk if _next_to(low[end - 2], low[end - 1]) else end - 1
        options += [best[at] + log10(size * (end - at)) for at in range(max(same, end - RUN), end - 2)]
        options += [best[at] + log10(47 * (end - at)) + 0.3 * (end - at - 1) for at in range(max(walk, end - RUN), end - 2)]
        options += [best[at] + log10(73_000) for at in dates.get(end, ())]
        for at in range(max(0, end - longest), end):
            if (price := words.get(low[at:end])) is not None:
                options.append(best[at] + price + (0.3 if value[at:end] != low[at:end] else 0))
        best[end] = min(options)
    return best[-1]


def word_prices(docs: DataFrame) -> DataFrame:
    """Each word of `docs` (text) with the decimal logarithm of the guesses that it takes if
    words are tried by falling frequency: the share of all documents' words, inverted.

    Words are lower-cased runs of 3 to 32 letters, counted once for each document. Values in a
    credential's place are not counted, nor are words of a single document, so that no
    secret makes itself known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column("text"):
                seen.update(set(_WORD.findall(_CONTEXT.sub(" ", text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])

    counts = settle(docs.select("text").mapInArrow(run, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0]
    return counts.select("word", F.log10(F.lit(total) / F.col("n")).alias("price"))


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Spans (kind, start, end) that fixed patterns find in one text, and the places (start,
    end) of all values that stand where a credential does, in code points."""
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return spans, [m.span(1) for m in _CONTEXT.finditer(text)]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    value = pa.struct([("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans, values = [], []
        for text in batch.column("text").to_pylist():
            known, places = find_secrets(text)
            spans.append([{"kind": kind, "start": a, "end": b} for kind, a, b in known])
            values.append([{"value": text[a:b], "start": a, "end": b} for a, b in places])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))],
            ["doc_id", "spans", "values"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every part of a value that could be a word."""
    for batch in batches:
        for value in batch.column("value").to_pylist():
            low = value.lower()
            for run in _LETTERS.finditer(low):
                # Long runs are passed on piece by piece.
                for first in range(run.start(), run.end(), 1000):
                    parts = {low[a:b] for a in range(first, min(first + 1000, run.end()))
                             for b in range(a + SHORTEST, min(a + LONGEST, run.end()) + 1)}
                    yield pa.RecordBatch.from_arrays([pa.array([value] * len(parts), pa.string()),
                                                      pa.array(parts, pa.string())], ["value", "word"])


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        guesses = []
        for value, words in zip(batch.column("value").to_pylist(), batch.column("words").to_pylist()):
            prices = dict(COMMON)
            for word in words or ():
                prices[word["word"]] = min(word["price"], prices.get(word["word"], word["price"]))
            guesses.append(log_guesses(value, prices))
        yield pa.RecordBatch.from_arrays([batch.column("value"), pa.array(guesses, pa.float64())], ["value", "log_guesses"])


def rate_values(values: DataFrame, prices: DataFrame) -> DataFrame:
    """Rate distinct `values` (value), knowing COMMON_WORDS and the words in `prices` (word,
    price): (value, log_guesses). Only words that are part of a value are looked up, so
    any number of words can be known."""
    met = values.mapInArrow(_parts, "value string, word string").join(prices, "word").groupBy("value").agg(
        F.collect_set(F.struct("word", "price")).alias("words"))
    return values.join(met, "value", "left").mapInArrow(_rated, "value string, log_guesses double")


def scan_secrets(docs: DataFrame, least_log_guesses: float = 10.0, prices: DataFrame | None = None) -> DataFrame:
    """Find secrets in the whole texts of `docs` (doc_id, text): (doc_id, spans, ratings).

    Spans are structs of kind, start and end (exclusive), in code points, by start and
    kind. `assign` is a credential's name with a value of 8 or more characters, `access` an
    access key id of 16 or more, `hex` a run of 32 or more hex digits. Ratings (start, end,
    log_guesses) has every value of 8 or more characters in a credential's place; those that take
    at least 10^least_log_guesses guesses and lie in no other span are also spans, of kind
    `guess`. Words have the `prices` (word, price) of :func:`word_prices`, by default those of
    `docs` itself. Null and empty texts have no spans; repeated rows are each scanned; other
    columns are ignored.
    """
    found = settle(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(
        _found, "doc_id long, spans array<struct<kind:string,start:int,end:int>>, "
                "values array<struct<value:string,start:int,end:int>>").withColumn("row", F.monotonically_increasing_id()))
    values = found.where("size(values) > 0").select("row", F.inline("values"))
    rated = rate_values(values.select("value").distinct(), word_prices(docs) if prices is None else prices)
    ratings = values.join(rated, "value").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "log_guesses"))).alias("ratings"))
    hard = F.filter("ratings", lambda one: (one.log_guesses >= least_log_guesses) & ~F.exists(
        "spans", lambda span: (span.start <= one.start) & (one.end <= span.end)))
    placed = lambda spans, kind: F.transform(spans, lambda one: F.struct(
        one.start.alias("start"), F.array_position(F.lit(list(KINDS)), kind(one)).alias("order"), one.end.alias("end")))
    spans = F.array_sort(F.concat(placed("spans", lambda one: one.kind), placed(hard, lambda one: F.lit("guess"))))
    return found.join(ratings, "row", "left").withColumn(
        "ratings", F.coalesce("ratings", F.array().cast("array<struct<start:int,end:int,log_guesses:double>>"))
    ).select("doc_id", F.transform(spans, lambda one: F.struct(
        F.element_at(F.lit(list(KINDS)), one.order.cast("int")).alias("kind"), one.start.alias("start"),
        one.end.alias("end"))).alias("spans"), "ratings")
