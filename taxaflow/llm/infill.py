"""Fill-in-the-middle training examples.

A text is cut at two of its token bounds, and its parts are put in another order, each
after a mark, so that a model learns to write the middle from what surrounds it. One match
of a repeated group covers the whole text and keeps where every repetition ended: that
gives the number of tokens and both cuts.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.llm.words import blocks

#: A token is a run of ASCII letters or any other single character.
_TOKENS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")


class Marks(NamedTuple):
    """What stands before each part. No mark may hold the first character of another,
    except as its own first character, so that a mark is found where it was put."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Example(NamedTuple):
    n: int
    form: str
    output: str
    prefix_chars: int | None
    middle_chars: int | None


def rearrange(text: str, draws: tuple[int, int, int, int], marks: Marks = Marks(),
              plain_share: int = 10, suffix_first_share: int = 20) -> Example:
    """Cut one text after draws[0] and draws[1] tokens, each taken modulo their number + 1.

    draws[2] leaves `plain_share` percent of the texts as they are, form `plain`, as are
    empty texts and those that hold a mark. Of the others, draws[3] gives
    `suffix_first_share` percent the form `spm` (suffix, prefix, middle), the rest `psm`.
    """
    ends = _TOKENS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or any(mark in text for mark in marks) or draws[2] % 100 >= 100 - plain_share:
        return Example(n, "plain", text, None, None)
    first, second = (ends[cut - 1] if cut else 0 for cut in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_share:
        form, output = "spm", f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}"
    else:
        form, output = "psm", f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}"
    return Example(n, form, output, len(prefix), len(middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, marks: Marks = Marks(), plain_share: int = 10,
                   suffix_first_share: int = 20) -> DataFrame:
    """Make an example of every whole text of `docs` (doc_id, text).

    Returns one row per input row: doc_id, n (tokens), form, output, and the length of
    the prefix and the middle in characters, null for `plain`. See :func:`rearrange`. The
    draws are the first 32-bit numbers of the SHA-256 of seed and doc_id, so reruns agree
    and rows with equal ids and texts give equal examples. A null text is an empty one; rows
    without an id share one set of draws. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                made = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    key = f"{seed}:{'' if doc_id is None else doc_id}"
                    draws = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
                    made.append(rearrange(text or "", draws, marks, plain_share, suffix_first_share))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *Example._fields])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The exact text that an example was made of, from its output and form alone."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, F.lit(len(first) + 1), F.char_length(output))
        one = F.substring_index(body, second, 1)
        rest = F.substring(body, F.char_length(one) + len(second) + 1, F.char_length(output))
        two = F.substring_index(rest, marks.middle, 1)
        return one, two, F.substring(rest, F.char_length(two) + len(marks.middle) + 1, F.char_length(output))

    prefix, suffix, middle = parts(marks.prefix, marks.suffix)
    late_suffix, late_prefix, late_middle = parts(marks.suffix, marks.prefix)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(late_prefix, late_middle, late_suffix)))
