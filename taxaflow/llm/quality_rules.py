"""Quality rules on whole texts, applied as a short-circuit cascade.

A text that one rule rejects is not shown to the next. So that most of the work is saved,
each rule is first timed on a sample of texts, and rules are ordered by the share of the
remaining texts they reject per second. The order changes the time, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taxaflow.llm.words import SPACES, blocks, byte_class, word_hashes

#: The order of rules is chosen on at most so many texts, each of at most so many bytes.
SAMPLE, SAMPLE_BYTES = 500, 100_000

_LINE_END = byte_class((0x0A, 0x0A))
_CAPITALS = byte_class((0x41, 0x5A))
_LETTERS = _CAPITALS | byte_class((0x61, 0x7A))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Texts:
    """Some texts and their statistics, which are computed when first asked for.

    texts["n_words"] has the statistic of that name for each text; see STATISTICS.
    """

    def __init__(self, column: pa.Array, known: dict[str, np.ndarray] | None = None):
        self.column, self.known, self._words = column, known or {}, None

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = STATISTICS[name](self)
        return self.known[name]

    def __len__(self) -> int:
        return len(self.column)

    def among(self, rows: np.ndarray) -> Texts:
        return Texts(self.column.take(pa.array(rows)), {name: values[rows] for name, values in self.known.items()})

    @property
    def words(self):
        if self._words is None:
            self._words = word_hashes(self.column, SPACES, lower=False)
        return self._words

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        return np.diff(np.append(0, np.cumsum(marked))[self.words.bounds])


def _repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements equal an earlier one of their owner, and which any other one."""
    order = np.lexsort((hashes, owners))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    later, any_other = np.zeros((2, len(order)), bool)
    later[order[1:]] = same
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return later, any_other


def _dup_lines(texts: Texts) -> np.ndarray:
    lines = word_hashes(texts.column, _LINE_END, lower=False)
    filled = np.append(0, np.cumsum(~SPACES[lines.data]))
    stops = np.minimum(np.append(lines.starts[1:], len(lines.data)), len(lines.data))
    owner = np.repeat(np.arange(len(texts)), lines.counts())
    kept = np.flatnonzero(filled[stops] > filled[lines.starts])
    later = _repeats(owner[kept], lines.hashes[kept])[0]
    return np.bincount(owner[kept][later], minlength=len(texts))


def _repeat_words(texts: Texts, window: int = 5) -> np.ndarray:
    words = texts.words
    hashes, at = words.shingles(window)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    found = at[_repeats(owner[at], hashes)[1]]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[found] += 1
    np.subtract.at(cover, found + window, 1)
    return np.diff(np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))[words.first])


#: Statistics of a text. Words are runs of characters other than white space.
STATISTICS: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda texts: texts.words.counts(),
    # Bytes 0x80 to 0xBF continue a character.
    "word_chars": lambda texts: texts.count(~SPACES[texts.words.data] & (texts.words.data & 0xC0 != 0x80)),
    # The characters # * $ % & | < >.
    "n_symbols": lambda texts: texts.count(_SYMBOLS[texts.words.data]),
    # Lines with a word that equal an earlier line.
    "n_dup_lines": _dup_lines,
    # Words in runs of five that the text has twice or more.
    "n_repeat_words": _repeat_words,
    "n_lines": lambda texts: texts.count(texts.words.data == 0x0A) + 1,
    "n_letters": lambda texts: texts.count(_LETTERS[texts.words.data]),
    "n_capitals": lambda texts: texts.count(_CAPITALS[texts.words.data]),
}


class Rule(NamedTuple):
    """A rule by name, with the texts it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


#: Rules that hold for prose in any language written with spaces.
BASE_RULES = (
    Rule("few words", lambda texts: texts["n_words"] < 10),
    Rule("repeated passages", lambda texts: 100 * texts["n_repeat_words"] > 20 * texts["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda texts: 10 * texts["n_symbols"] > texts["n_words"]),
    Rule("repeated lines", lambda texts: 10 * texts["n_dup_lines"] > 3 * texts["n_lines"]),
    Rule("long words", lambda texts: texts["word_chars"] > 20 * texts["n_words"]),
    Rule("capitals", lambda texts: 10 * texts["n_capitals"] > 3 * texts["n_letters"]),
)


def by_rejection_per_cost(rules: Sequence[Rule], sample: pa.Array, reported: Sequence[str] = ()) -> tuple[Rule, ...]:
    """Order `rules` by the texts of `sample` that each rejects per second, counting only
    those that the rules before it leave. Statistics that are reported for every text are
    there anyway and cost nothing."""
    whole = Texts(sample)
    known = {name: whole[name] for name in reported}
    rejected, seconds = {}, {}
    for rule in rules:
        started = perf_counter()
        rejected[rule] = rule.rejects(Texts(sample, dict(known)))
        seconds[rule] = perf_counter() - started
    left, order = np.ones(len(sample), bool), []
    while len(order) < len(rules):
        best = max((rule for rule in rules if rule not in order),
                   key=lambda rule: ((rejected[rule] & left).sum() / seconds[rule], -seconds[rule]))
        order.append(best)
        left &= ~rejected[best]
    return tuple(order)


def cascade(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """The index of the first rule that rejects each text, -1 for those that pass all."""
    verdict = np.full(len(texts), -1)
    rows = np.arange(len(texts))
    for at, rule in enumerate(rules):
        if not len(rows):
            break
        failed = rule.rejects(texts)
        verdict[rows[failed]] = at
        if failed.any():
            left = np.flatnonzero(~failed)
            rows, texts = rows[left], texts.among(left)
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, reported: Sequence[str] = ()) -> DataFrame:
    """Apply `rules` to the whole texts of `docs` (doc_id, text).

    Returns one row per input row: doc_id, the statistics named in `reported`, kept, and
    rejected_by, the name of the rule that rejected the text first or null. Which of several
    rules that is depends on their order, and so on the machine's speed; kept does not. A
    null text is an empty one. Rows may repeat; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows are taken from as few partitions as hold enough of them.
    sample = docs.select("text").where(F.octet_length("text") <= SAMPLE_BYTES).sample(0.1, 7).take(SAMPLE)
    order = by_rejection_per_cost(rules, pa.array([row.text for row in sample], pa.string()), reported)
    names = pa.array([*(rule.name for rule in order), None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                texts = Texts(part.column("text"))
                columns = [pa.array(texts[name].astype(np.int64)) for name in reported]
                verdict = cascade(texts, order)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns, pa.array(verdict < 0), names.take(pa.array(verdict % len(names)))],
                    ["doc_id", *reported, "kept", "rejected_by"])

    return docs.mapInArrow(run, ", ".join(
        ["doc_id long", *(f"{name} long" for name in reported), "kept boolean", "rejected_by string"]))
