"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on text statistics of labelled documents. Every path from a
root to a node is a rule, a conjunction of bounds on statistics. A lasso-penalised
logistic regression over the rules keeps a few of them, and these are compiled into
one Spark column expression that scores any number of documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.llm.components import settle

#: The rules are learnt from at most this many labelled documents.
SAMPLE = 20_000

#: Characters whose share of a text is a statistic.
SHARES = {
    "upper": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "space": r"[\x20\x09-\x0D]",
    "stop": r"[.,;:?]",
    "symbol": r"[^\p{L}\p{M}\p{Nd}\s.,;:?'\"()-]",
}


def statistics(text: str = "text") -> dict[str, Column]:
    """Columns with the statistics of a text; those of a null text are all zero."""
    whole = F.coalesce(text, F.lit(""))
    size = F.greatest(F.char_length(whole), F.lit(1))
    lines = F.split(whole, "\n")
    return {
        "size": F.log1p(F.char_length(whole).cast("double")),
        **{name: F.regexp_count(whole, F.lit(pattern)) / size for name, pattern in SHARES.items()},
        "line": F.size(lines) / size,
        "repeat": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a tuple of (statistic, is an upper bound, bound)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, text: str = "text") -> Column:
        """Probability of label 1 of a text, as one expression.

        The statistics are bound once for all rules. Were they columns of their own, a
        filter on the score would be planned with a copy of them for every rule.
        """
        def combined(of: Column) -> Column:
            fired = [F.when(_holds(rule, of.getField), weight).otherwise(0.0) for weight, rule in self.rules]
            return 1 / (1 + F.exp(-reduce(Column.__add__, fired, F.lit(self.intercept))))

        bound = F.array(F.struct(*[c.alias(n) for n, c in statistics(text).items()]))
        return F.element_at(F.transform(bound, combined), 1)


def _holds(rule, of=F.col) -> Column:
    return reduce(Column.__and__, [of(name) <= bound if upper else of(name) > bound for name, upper, bound in rule])


def _paths(tree: str, names: list[str]) -> set[tuple]:
    """Every path of a tree's printed form, down to each node below the root."""
    found, path = set(), []
    for depth, condition, name, sign, bound in re.findall(
            r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)$", tree, re.M):
        level = len(depth) - len(re.search(r"^( *)If", tree, re.M)[1])
        path = path[:level] + [(names[int(name)], sign == "<=", float(bound))]
        found.add(tuple(sorted(set(path))))
    return found


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from `labelled` (text, label), where label is 0 or 1; others are ignored.

    Without examples of both labels there are no rules, and every text has the same
    score: the share of label 1, or one half if there is no example at all.
    """
    names = list(statistics())
    rows = settle(labelled.where("label in (0, 1)").select(
        F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics().items()])).coalesce(4)
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleModel(0.0 if not n else 20.0 if ones else -20.0, ())
    features = rows.withColumn("features", array_to_vector(F.array(*names)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(features)
    rules = sorted(set().union(*(_paths(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleModel(0.0, ())
    fired = rows.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(settle(fired))
    kept = [(float(w), rule) for w, rule in zip(lasso.coefficients, rules) if w]
    return RuleModel(float(lasso.intercept), tuple(kept))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """Texts and labels (text, label) of up to `most` labelled documents that are not
    held out, chosen by the hash of their doc_id. Their ids, at most `most`, are
    broadcast, so no text is shuffled."""
    chosen = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id: str, parts: int = 5, part: int = 0) -> Column:
    """True for the documents whose labels are kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def with_score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add `score`, from 0 to 1, to `docs` (text); it replaces a column of that name."""
    return docs.withColumn("score", model.score())
