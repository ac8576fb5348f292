"""A quality classifier made of few readable rules.

Trees of a small forest, fitted on labelled texts' statistics, give candidate rules: the conditions
on the way to each node. A logistic regression with a lasso penalty weighs them, most with zero.
The rest are compiled into one column expression, so that scoring runs inside the query plan.

Statistics are taken once, over whole texts; null and empty texts have zeros. With labels of one
kind only, or none, all texts score the smoothed share of good labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.sources.store import output_root

#: Labelled texts that the rules are fitted on, at most.
MAX_LABELLED = 50_000
TREES, DEPTH, LASSO = 10, 3, 0.001
GOOD_FROM = 0.3


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, whether above, threshold) that hold together, and their weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        return reduce(lambda a, b: a & b, [statistic(name) > value if above else statistic(name) <= value
                                           for name, above, value in self.conditions])


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text as columns of the query plan."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")

    def share(other_than: str) -> Column:
        return F.length(F.regexp_replace(text, other_than, "")) / length

    return {
        "length": F.log1p(F.length(text)),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.when(F.length(text) > 0, F.size(F.array_distinct(words)) / F.size(words)).otherwise(0.0),
        "upper_case": share(r"[^\p{Lu}]+"),
        "symbols": share(r"[\p{L}\p{N}\s.,;:'\"()-]+"),
        "digits": share(r"[^0-9]+"),
        "lines": F.size(F.split(text, "\n")) / length,
    }


def _paths(node, names: list[str], conditions: tuple = ()) -> list[tuple]:
    """Conditions on the way to each node below this one."""
    if node.subtreeDepth() == 0:
        return [conditions] if conditions else []
    split = node.split()
    name, value = names[split.featureIndex()], split.threshold()
    below = [path for child, above in ((node.leftChild(), False), (node.rightChild(), True))
             for path in _paths(child, names, (*conditions, (name, above, value)))]
    return ([conditions] if conditions else []) + below


def fit_rules(labelled: DataFrame, names: list[str]) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from rows with statistics and label (0 or 1)."""
    counts = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    good, total = counts.get(1, 0), sum(counts.values())
    if good in (0, total):
        return math.log((good + 1) / (total - good + 1)), []
    sample = (labelled.withColumn("label", F.col("label").cast("double"))
              .withColumn("features", array_to_vector(F.array(*names))).repartition(2).cache())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(sample)
    paths = dict.fromkeys(p for tree in forest.trees for p in _paths(tree._java_obj.rootNode(), names))
    rules = [Rule(path) for path in paths]
    flags = sample.select("label", array_to_vector(F.array(
        *[rule.holds().cast("double") for rule in rules])).alias("features")).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=50, standardization=False).fit(flags)
    flags.unpersist()
    sample.unpersist()
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, model.coefficients) if w]
    return float(model.intercept), weighted


def score(intercept: float, rules: list[Rule], statistics: Column) -> Column:
    """Probability of a good text, from a struct of its statistics."""
    total = sum((F.when(rule.holds(statistics.getField), rule.weight).otherwise(0.0) for rule in rules), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def measured_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Label and statistics of a bounded sample of the labelled texts.

    It is chosen by key, so that a group of copies has no more weight than its rows. Of labels of one
    key that disagree, the lower one counts. The chosen keys are few however many labels there are, so
    they are sent to the documents, and no text is shuffled.
    """
    known = labels.where("label IS NOT NULL").groupBy(F.col(key).alias("_key")).agg(F.min("label").alias("_label"))
    total = known.count()
    share = min(1.0, MAX_LABELLED / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.col("_label").alias("label"),
        *[value.cast("double").alias(name) for name, value in statistics(F.col(text)).items()])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Column:
    """A score column for any frame with the text column; `labels` holds key and label.

    Only a sample of the labelled texts is measured here. It is written to the shared checkpoint folder.
    """
    output_root(docs.sparkSession)
    stats = {name: value.cast("double") for name, value in statistics(F.col(text)).items()}
    table = measured_sample(docs, labels, key, text).checkpoint()
    intercept, rules = fit_rules(table, list(stats))
    measured = F.struct(*[value.alias(name) for name, value in stats.items()])
    # The statistics are bound to a variable, so each is taken once however many rules use it.
    return F.element_at(F.transform(F.array(measured), lambda x: score(intercept, rules, x)), 1)


def scored(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The keys of all documents with their score; `labels` holds key and label."""
    return docs.select(F.col(key), fit(docs, labels, key, text).alias("score"))
