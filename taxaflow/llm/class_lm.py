"""Score texts with a class-based bigram language model.

Frequent words are put into classes by exchange clustering: in each sweep, words move to
the class that makes the training text most likely. Then every other word of the training
text gets the class that suits the classes of its neighbours best. A word's probability is
that of its class after the previous word's class, times that of the word within its class.
Words that were never seen take the class with the most distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.llm.components import settle
from taxaflow.llm.words import SPACES, blocks, word_hashes

#: Words that make up at least one in so many tokens are sent to every task, and those
#: of one in CLUSTERED take part in the exchange. There can be no more words than that.
FREQUENT, CLUSTERED = 1 << 21, 1 << 13
#: Tokens that a task counts before it passes sums on.
COUNTED = 4_000_000

_END = np.uint64(0)


@dataclass
class Tokens:
    """Hashed tokens of a block of texts, each text closed by an end token."""

    hashes: np.ndarray
    first: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    words = word_hashes(texts, SPACES)
    return Tokens(np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first)))


def _summed(batches: Iterator[pa.RecordBatch], keys, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Count the values that `keys` makes of each block, COUNTED or more at a time."""
    held, n = [], 0

    def sums():
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], names)

    for batch in batches:
        for part in blocks(batch):
            held.append(keys(_tokens(part.column("text"))))
            n += len(held[-1])
            if n >= COUNTED:
                yield sums()
                held, n = [], 0
    if held:
        yield sums()


@dataclass
class ClassModel:
    """Counts and classes of the training words.

    `words` are the frequent words' hashes in ascending order, with their counts and
    classes; `table` (hash, n, class) has all others. `follow` holds the decimal
    logarithms of the probabilities of a class (column) after another (row), and `room`
    the tokens and distinct words of each class, with one more for words never seen.
    """

    n: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    follow: np.ndarray
    room: np.ndarray
    unseen: int
    table: DataFrame

    def unigram(self, count):
        return np.log10((count + 1) / (self.n + self.distinct + 1))


def _placed(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each token in the sorted `words`; their number for the others."""
    at = np.searchsorted(words, tokens)
    known = at < len(words)
    known[known] = words[at[known]] == tokens[known]
    return np.where(known, at, len(words))


def fit(docs: DataFrame, classes: int = 32, sweeps: int = 12) -> ClassModel:
    """Learn from all texts of `docs` (text); null texts count as empty ones."""
    spark = docs.sparkSession
    texts = docs.select("text")
    table = settle(texts.mapInArrow(
        lambda batches: _summed(batches, lambda tokens: tokens.hashes, ["hash", "n"]), "hash long, n long"
    ).groupBy("hash").agg(F.sum("n").alias("n")))
    n, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end token is always among the clustered words, so each text starts after a class.
    frequent = table.where((F.col("n") * FREQUENT >= n) & (F.col("hash") != int(_END))).toArrow()
    ends = table.where(F.col("hash") == int(_END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = np.append(frequent.column("hash").to_numpy().view(np.uint64), _END)
    order = np.argsort(words)
    words, counts = words[order], np.append(frequent.column("n").to_numpy(), ends)[order]
    clustered = np.flatnonzero((counts * CLUSTERED >= n) | (words == _END))
    known, k = spark.sparkContext.broadcast(words[clustered]), len(clustered)

    def pairs(tokens: Tokens) -> np.ndarray:
        at = _placed(tokens.hashes, known.value)
        end = _placed(np.array([_END]), known.value)
        before = np.concatenate([end, at[:-1]])
        return (before * (k + 1) + at).astype(np.uint64)

    pair_counts = texts.mapInArrow(lambda batches: _summed(batches, pairs, ["pair", "n"]), "pair long, n long"
                                   ).groupBy("pair").agg(F.sum("n").alias("n"))
    before, after = F.expr(f"int(pair div {k + 1})"), F.expr(f"int(pair % {k + 1})")
    neighbours = settle(pair_counts.select(F.explode(F.array(
        F.struct(before.alias("word"), after.alias("other"), F.lit(1).alias("side"), "n"),
        F.struct(after.alias("word"), before.alias("other"), F.lit(0).alias("side"), "n"))).alias("e")
    ).select("e.*").repartition("word"))
    own, follow, sizes = _exchange(neighbours, np.append(counts[clustered], 0), classes, sweeps)
    others = _best_classes(texts, words[clustered], own, follow, sizes)
    of = np.full(len(words), classes)
    of[clustered] = own[:k]
    known = others.where(F.col("n") * FREQUENT >= n).toArrow()
    of[_placed(known.column("hash").to_numpy().view(np.uint64), words)] = known.column("class").to_numpy()
    rare = others.where(F.col("n") * FREQUENT < n)
    members = np.bincount(of, minlength=classes)
    for of_class, more in rare.groupBy("class").count().collect():
        members[of_class] += more
    joint = _joint(texts, words, of, classes, rare)
    sizes = joint.sum(axis=0)
    return ClassModel(n, distinct, words, counts, of, _log_follow(joint), sizes + members + 1,
                      int(members.argmax()), rare)


def _log_follow(joint: np.ndarray) -> np.ndarray:
    """Log-probabilities of a class after another, from the counts of both in a row."""
    share = (joint.sum(axis=0) + 1) / (joint.sum() + len(joint))
    return np.log10((joint + share) / (joint.sum(axis=1, keepdims=True) + 1))


def _best_classes(texts: DataFrame, words: np.ndarray, own: np.ndarray, follow: np.ndarray,
                  sizes: np.ndarray) -> DataFrame:
    """Every token outside the clustered `words`, with its count and best class: (hash, n, class).

    `own` has the classes of `words` and, last, that of all others. A word's tokens are
    counted by the classes before and after them, which are few, however frequent it is.
    """
    width = len(follow)
    shared = texts.sparkSession.sparkContext.broadcast((words, own))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = shared.value
        held, n = [], 0

        def sums():
            hashes, beside = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((beside, hashes))
            hashes, beside = hashes[order], beside[order]
            new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (beside[1:] != beside[:-1])))
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes[new].view(np.int64)), pa.array(beside[new]),
                 pa.array(np.diff(np.append(new, len(hashes))))], ["hash", "beside", "n"])

        for batch in batches:
            for part in blocks(batch):
                tokens = _tokens(part.column("text"))
                at = _placed(tokens.hashes, words)
                other = np.flatnonzero(at == len(words))
                classes = own[at]
                # The last token of a block is an end token, so others have both neighbours.
                before = np.where(other > 0, classes[other - 1], own[_placed(np.array([_END]), words)[0]])
                held.append((tokens.hashes[other], (before * width + classes[other + 1]).astype(np.int32)))
                n += len(other)
                if n >= COUNTED:
                    yield sums()
                    held, n = [], 0
        if n:
            yield sums()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = batch.column("met")
            row = np.repeat(np.arange(batch.num_rows), np.asarray(pa.compute.list_value_length(met)))
            beside, n = (np.asarray(x) for x in met.flatten().flatten())
            count = lambda side: np.bincount(
                row * width + side, n, batch.num_rows * width).reshape(batch.num_rows, width)
            before, after = count(beside // width), count(beside % width)
            total = before.sum(axis=1)
            gain = before @ follow + after @ follow.T - total[:, None] * np.log10(sizes + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), pa.array(total.astype(np.int64)),
                 pa.array(gain[:, :-1].argmax(axis=1).astype(np.int32))], ["hash", "n", "class"])

    met = texts.mapInArrow(cells, "hash long, beside int, n long").repartition("hash").groupBy("hash", "beside").agg(
        F.sum("n").alias("n")).groupBy("hash").agg(F.collect_list(F.struct("beside", "n")).alias("met"))
    return settle(met.mapInArrow(best, "hash long, n long, class int"))


@dataclass
class Places:
    """Tokens of a block and their classes; `width` - 1 stands for the class of a rare word.

    `rare` are the positions of the rare words, `previous` the hash before each if that is
    rare too, or else its own, and `beside` the classes before and after it, as one number.
    """

    at: np.ndarray
    before: np.ndarray
    own: np.ndarray
    rare: np.ndarray
    previous: np.ndarray
    beside: np.ndarray


def _places(tokens: Tokens, words: np.ndarray, classes: np.ndarray, width: int) -> Places:
    at = _placed(tokens.hashes, words)
    own = np.append(classes, width - 1)[at]
    before = np.concatenate([classes[_placed(np.array([_END]), words)], own[:-1]])
    rare = np.flatnonzero(at == len(words))
    previous = tokens.hashes[np.where(before[rare] == width - 1, rare - 1, rare)]
    return Places(at, before, own, rare, previous, (before[rare] * width + own[rare + 1]).astype(np.int32))


def _with_classes(rare: DataFrame, table: DataFrame, width: int, unseen: int) -> DataFrame:
    """Add to rare tokens (hash, previous, beside) their count and class, and the classes
    `before` and `after` them; `after` is `width` - 1 if the next token is rare too."""
    earlier = table.select(F.col("hash").alias("previous"), F.col("class").alias("earlier"))
    before = F.expr(f"int(beside div {width})")
    # Only words after another rare one are moved a second time.
    alone = rare.where("previous = hash").join(table, "hash", "left").withColumn("earlier", F.col("class"))
    chained = rare.where("previous <> hash").join(table, "hash", "left").join(earlier, "previous", "left")
    return alone.drop("previous").unionByName(chained.drop("previous")).withColumns({
        "n": F.coalesce("n", F.lit(0)), "class": F.coalesce("class", F.lit(unseen)),
        "before": F.when(before < width - 1, before).otherwise(F.coalesce("earlier", F.lit(unseen))),
        "after": F.expr(f"int(beside % {width})")})


def _joint(texts: DataFrame, words: np.ndarray, of: np.ndarray, classes: int, table: DataFrame) -> np.ndarray:
    """How often each class (column) comes after another (row), over all tokens."""
    width = classes + 1
    shared = texts.sparkSession.sparkContext.broadcast((words, of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["hash", "previous", "beside", "times"]
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            for part in blocks(batch):
                tokens = _tokens(part.column("text"))
                found = _places(tokens, *shared.value, width)
                total += np.bincount(found.before * width + found.own, minlength=width * width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.hashes[found.rare].view(np.int64)), pa.array(found.previous.view(np.int64)),
                     pa.array(found.beside), pa.array(np.ones(len(found.rare), np.int64))], names)
        # Pairs without a rare word need no look-up: they are passed on as sums, as end tokens.
        sums = np.flatnonzero(total.reshape(width, width)[:-1, :-1])
        pair = sums // classes * width + sums % classes
        none = pa.array(np.full(len(pair), _END).view(np.int64))
        yield pa.RecordBatch.from_arrays([none, none, pa.array(pair.astype(np.int32)), pa.array(total[pair])], names)

    met = _with_classes(texts.mapInArrow(run, "hash long, previous long, beside int, times long"), table, width, 0)
    joint = np.zeros((width, width))
    for summed, before, own, after, n in met.groupBy(
            (F.col("hash") == int(_END)).alias("summed"), "before", "class", "after").agg(F.sum("times")).collect():
        if summed:
            joint[before, after] += n
        else:
            joint[before, own] += n
            joint[own, after] += n
    return joint[:-1, :-1]


def _exchange(neighbours: DataFrame, counts: np.ndarray, classes: int, sweeps: int):
    """Move words between classes; the last word stands for all others and stays.

    Each sweep counts, on the executors, how often every word has each class before and
    after it. These are at most CLUSTERED rows of two numbers per class.
    """
    k = len(counts) - 1
    own = np.append(np.argsort(np.argsort(-counts[:k])) % classes, classes)
    for sweep in range(sweeps + 1):
        beside = np.zeros((k + 1, 2, classes + 1))
        for word, sums in _class_counts(neighbours, own, classes + 1):
            beside[word] = np.reshape(sums, (2, classes + 1))
        joint = np.zeros((classes + 1, classes + 1))
        np.add.at(joint, own, beside[:, 1])
        sizes = joint.sum(axis=0)
        follow = _log_follow(joint)
        if sweep == sweeps:
            return own, follow, sizes
        gain = beside[:, 1] @ follow.T + beside[:, 0] @ follow - beside[:, 1].sum(axis=1)[:, None] * np.log10(sizes + 1)
        moving = np.arange(k) % 2 == sweep % 2
        own[:k][moving] = gain[:k, :classes].argmax(axis=1)[moving]


def _class_counts(neighbours: DataFrame, own: np.ndarray, classes: int) -> list:
    known = neighbours.sparkSession.sparkContext.broadcast(own)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for frame in frames:
            cell = frame["side"].to_numpy() * classes + known.value[frame["other"].to_numpy()]
            words, at = np.unique(frame["word"].to_numpy(), return_inverse=True)
            sums = np.bincount(at * 2 * classes + cell, frame["n"].to_numpy(), len(words) * 2 * classes)
            for word, row in zip(words.tolist(), sums.reshape(len(words), -1)):
                total[word] = total.get(word, 0) + row
        if total:
            yield pd.DataFrame({"word": list(total), "sums": [row.tolist() for row in total.values()]})

    return neighbours.mapInPandas(run, "word int, sums array<double>").collect()


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the whole texts of `docs` (doc_id, text).

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known (those
    seen in training), base_score (decimal log-probability by smoothed word counts
    alone) and score (by the class model). Null and empty texts are an end token only.
    """
    width = len(model.follow) + 1
    # Terms that need a rare word's class or count are 0 here and added afterwards.
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.classes, np.append(model.counts > 0, False), np.pad(model.follow, (0, 1)),
         np.append(np.log10((model.counts + 1) / model.room[model.classes]), 0.0),
         np.append(model.unigram(model.counts), 0.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes, seen, follow, within, unigram = shared.value
        for batch in batches:
            for part in blocks(batch):
                tokens = _tokens(part.column("text"))
                found = _places(tokens, words, classes, width)
                starts = tokens.first[:-1]
                ends = pa.array(np.searchsorted(found.rare, tokens.first).astype(np.int32))
                listed = lambda values: pa.ListArray.from_arrays(ends, pa.array(values))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("row"), pa.array(np.diff(tokens.first), pa.int64()),
                    pa.array(np.add.reduceat(seen[found.at].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(unigram[found.at], starts)),
                    pa.array(np.add.reduceat(follow[found.before, found.own] + within[found.at], starts)),
                    listed(tokens.hashes[found.rare].view(np.int64)), listed(found.previous.view(np.int64)),
                    listed(found.beside),
                ], ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "hash", "previous", "beside"])

    scored = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "row", F.monotonically_increasing_id()).mapInArrow(
        run, "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, "
             "hash array<long>, previous array<long>, beside array<int>"))
    follow = F.lit(np.pad(model.follow, (0, 1)).ravel().tolist())
    room = F.lit(model.room.astype(float).tolist())
    after = lambda first, second: F.get(follow, F.col(first) * width + F.col(second))
    rare = _with_classes(scored.select("row", F.inline(F.arrays_zip("hash", "previous", "beside"))),
                         model.table, width, model.unseen)
    rest = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("known"),
        F.sum(F.log10((F.col("n") + 1) / F.lit(float(model.n + model.distinct + 1)))).alias("base"),
        F.sum(after("before", "class") + after("class", "after")
              + F.log10((F.col("n") + 1) / F.get(room, F.col("class")))).alias("classed"))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.drop("hash", "previous", "beside").join(rest, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "known"), add("base_score", "base"), add("score", "classed"))


def held_out(doc_id: str, parts: int = 7, part: int = 2) -> Column:
    """True for the documents whose texts are kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
