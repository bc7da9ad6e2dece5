"""Text quality by a sparse ensemble of rules.

Trees grown on simple statistics of labelled texts give paths, and each path is
a rule: a conjunction of bounds on statistics.  A logistic regression with a
lasso penalty gives most rules the weight zero.  What remains is one Spark
expression over the statistics, so texts are scored without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import stored

TREES, DEPTH = 12, 3
PENALTY = 0.002
BRANCH = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


@dataclass(frozen=True)
class Rule:
    """Bounds (statistic, '<=' or '>', value) that must all hold, and what that adds to the log odds."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        found = F.lit(True)
        for name, side, value in self.bounds:
            found &= F.col(name) <= value if side == "<=" else F.col(name) > value
        return found


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    intercept: float


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means that describe a text; all are 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(F.translate(text, "\n\t\r", "   ")), " +")
    lines = F.split(text, "\n")

    def share_without(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / length

    return {
        "log_length": F.log1p(F.length(text)),
        "upper": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / length,
        "letters": F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) / length,
        "digits": share_without("0123456789"),
        "symbols": share_without("#$%&*+=<>@^_|~{}[]\\/"),
        "marks": share_without("!?"),
        "stops": share_without(".,;:"),
        "spaces": share_without(" "),
        "bars": share_without("|"),
        "word_length": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.when(F.length(text) > 0, F.size(F.array_distinct(words)) / F.size(words)).otherwise(0.0),
        "distinct_lines": F.when(F.length(text) > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0),
    }


def described(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """documents with the struct column statistics, which replaces one of that name."""
    values = [value.cast("double").alias(name) for name, value in statistics(F.col(text_column)).items()]
    return documents.withColumn("statistics", F.struct(*values))


def tree_paths(description: str, names: list[str]) -> list[Rule]:
    """A rule for each branch of the trees that toDebugString describes: the bounds from the root to there."""
    found, path = {}, []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree"):
            path = []
        elif branch := BRANCH.search(line):
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(branch[2])], branch[3], float(branch[4]))))
            found[tuple(sorted({bound for _, bound in path}))] = None
    return [Rule(bounds) for bounds in found]


def train(labelled: DataFrame, label_column: str = "quality", trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> QualityModel:
    """A model from the statistics of all rows with a label of 0 or 1; rows with other labels are left out.

    With only one kind of label, or none, the model has no rules and gives
    every text the same score.
    """
    names = list(statistics(F.lit("")))
    rows = stored(labelled.select(F.col(label_column).cast("double").alias("label"), "statistics.*").where("label in (0, 1)"))
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel((), 4.0 if 1.0 in counts else -4.0 if counts else 0.0)

    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="0.5").fit(vectors)
    rules = tree_paths(forest.toDebugString, names)
    held = rows.select("label", F.array(*[rule.holds().cast("double") for rule in rules]).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held.select("label", array_to_vector("held").alias("features")))
    weighted = (Rule(rule.bounds, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight)
    return QualityModel(tuple(weighted), float(lasso.intercept))


def score(documents: DataFrame, model: QualityModel, score_column: str = "score") -> DataFrame:
    """documents, which have statistics, with the chance from 0 to 1 that a text is good."""
    log_odds = F.lit(model.intercept)
    for rule in model.rules:
        inside = Rule(tuple((f"statistics.{name}", side, value) for name, side, value in rule.bounds))
        log_odds += F.when(inside.holds(), rule.weight).otherwise(0.0)
    return documents.withColumn(score_column, 1 / (1 + F.exp(-log_odds)))
