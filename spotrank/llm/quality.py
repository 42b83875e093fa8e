"""A quality score for texts from a sparse ensemble of rules.

Shallow trees over text statistics propose conjunctive rules, a lasso logistic regression
keeps the few that matter, and the kept rules become one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import bounded_sample
from spotrank.session import cut_lineage


def _share_removed(text: Column, pattern: str) -> Column:
    """Share of a text's characters that ``pattern`` matches."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def text_statistics(text: Column) -> dict[str, Column]:
    """What rules may look at: numbers of one text alone, all defined for an empty one."""
    words = F.split(text, r"\s+")
    n_words = F.size(words)
    return {
        "n_words": n_words.cast("double"),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "upper": _share_removed(text, r"\p{Lu}+"),
        "symbols": _share_removed(text, r"[^\p{L}\p{N}\s.,]+"),
        "digits": _share_removed(text, r"\p{N}+"),
        "stops": _share_removed(text, r"[.,]+"),
        "line_words": n_words / F.size(F.split(text, "\n")),
    }


def with_statistics(rows: DataFrame) -> DataFrame:
    """(doc_id, the statistics of ``text``, ...the rest of ``rows``)."""
    filled = rows.withColumn("text", F.coalesce("text", F.lit("")))
    return filled.withColumns(text_statistics(F.col("text"))).drop("text")


@dataclass(frozen=True)
class Rule:
    """All of (statistic, is above, threshold) hold."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) > t if above else F.col(s) <= t for s, above, t in self.terms))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of the positive label, over the statistics' columns."""
        total = sum((F.when(r.column(), F.lit(w)).otherwise(0.0) for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(trees, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner node's child, as a rule."""
    found: dict[Rule, None] = {}
    for tree in trees:
        open_nodes = [(tree._call_java("rootNode"), ())]
        while open_nodes:
            node, terms = open_nodes.pop()
            if terms:
                found[Rule(terms)] = None
            if node.subtreeDepth():
                split = node.split()
                name, at = names[split.featureIndex()], split.threshold()
                open_nodes += [(node.leftChild(), (*terms, (name, False, at))), (node.rightChild(), (*terms, (name, True, at)))]
    return list(found)


def fit(rows: DataFrame, sample: int = 20_000, trees: int = 10, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """An ensemble from (doc_id, text, label) rows with labels 0 and 1.

    Learns from at most about ``sample`` rows, picked by a hash of their id.  With labels of
    one kind only, it scores that kind's share for every text.
    """
    names = list(text_statistics(F.lit("")))
    picked = bounded_sample(rows.where(F.col("label").isin(0, 1)), "doc_id", sample)
    table = cut_lineage(with_statistics(picked.select("text", F.col("label").cast("double").alias("label"))), "statistics")
    counts = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(40.0 if 1.0 in counts else -40.0 if counts else 0.0, {})
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table).select("features", "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.5).fit(vectors)
    rules = tree_rules(forest.trees, names)
    if not rules:
        return RuleEnsemble(0.0, {})
    held = table.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False).fit(held.select("features", "label"))
    return RuleEnsemble(float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients, strict=True) if w})


def score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """(doc_id, score) for every row; a null text scores as an empty one.

    Repeated rows score alike, an empty table gives no rows, and other columns are ignored.
    """
    return with_statistics(documents.select("doc_id", "text")).select("doc_id", model.score().alias("score"))
