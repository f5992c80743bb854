"""Document quality by a sparse ensemble of rules.

Shallow trees are grown on text statistics; every path in them is a rule, a conjunction of
comparisons. A lasso logistic regression on the rules keeps few of them, and those are
compiled into one Spark column, so scoring is a plain projection that anyone can read.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import staged
from souk.llm.words import computed_once, words

TRAINING_ROWS = 20_000     # bounded sample of labelled documents that the rules are fitted to
TREES, DEPTH = 12, 3
LASSO = 0.002
ACCEPTED = 0.3             # least score of a document worth keeping


def statistics(text: Column) -> Column:
    """A struct of statistics of a text; for null and empty texts all are 0."""
    def measure(t: Column) -> Column:
        chars, n = F.greatest(F.length(t["text"]), F.lit(1)), F.greatest(F.size(t["words"]), F.lit(1))

        def count(pattern: str) -> Column:
            return F.size(F.split(t["text"], pattern)) - 1
        stats = {
            "chars": F.length(t["text"]),
            "word_length": F.length(t["text"]) / n,
            "distinct_words": F.size(F.array_distinct(t["words"])) / n,
            "capitals": count(r"\p{Lu}") / chars,
            "digits": count(r"\p{Nd}") / chars,
            "marks": count(r"[^\p{L}\p{M}\p{N}\s.,;:'\"()?-]") / n,
            "lines": count("\n") / n,
        }
        return F.struct(*[c.cast("double").alias(k) for k, c in stats.items()])
    return computed_once(F.struct(F.coalesce(text, F.lit("")).alias("text"), words(text).alias("words")), measure)


@dataclass(frozen=True)
class Rule:
    """All comparisons hold: (statistic, whether above the bound, bound)."""
    tests: tuple[tuple[str, bool, float], ...]

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for name, above, bound in self.tests:
            value = stats[name]
            out = out & ((value > bound) if above else (value <= bound))
        return out


@dataclass(frozen=True)
class RuleModel:
    bias: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        """Chance of good quality, as one expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node below it, read from a tree model's description."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree"):
            path, top = [], None
        elif found:
            indent = len(found[1])
            top = indent if top is None else top
            path = path[:indent - top] + [(names[int(found[2])], found[3] == ">", float(found[4]))]
            rules[Rule(tuple(sorted(path)))] = None
    return list(rules)


def fit_rules(labelled: DataFrame) -> RuleModel:
    """Fit to rows with stats and label (1 good, 0 bad; null labels are left out). Rows that
    are alike in both count once, so copies of one text can't fill the sample.

    With one kind of label only, the model has no rule and scores that label's share,
    held off 0 and 1; without labels it scores 0.5.
    """
    sample = staged(labelled.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), "stats").distinct()
                    .orderBy(F.xxhash64("stats"), "label").limit(TRAINING_ROWS), "training")
    n, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    names = sample.schema["stats"].dataType.names
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample.select("label", "stats.*"))
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_rules(trees.toDebugString, names)
    hits = sample.select("label", *[r.column(F.col("stats")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=40).fit(
        VectorAssembler(inputCols=hits.columns[1:], outputCol="features").transform(hits))
    weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6)
    return RuleModel(float(lasso.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Rules are fitted to labels.quality of the documents that aren't held out. predicted is
    1 from a score of ACCEPTED. Null and empty texts are scored by their statistics, all 0.
    A document with several labels counts once for each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    measured = staged(docs.select("doc_id", held_out.alias("held_out"), statistics(F.col("text")).alias("stats")), "statistics")
    model = fit_rules(measured.where("not held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return (measured.withColumn("score", model.score(F.col("stats")))
            .select("doc_id", "held_out", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
