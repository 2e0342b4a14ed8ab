"""A quality classifier made of readable rules.

Small trees over text statistics propose rules: every path from a root is a
conjunction of thresholds. A lasso logistic regression keeps the few rules that
matter and weighs them. What remains is compiled into one Spark column
expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.llm.conditions import Condition, Rule, cut_points, rule_column, rule_holds
from arcflow.llm.samples import SAMPLE_ROWS, bounded_sample, fold
from arcflow.llm.text_statistics import STATISTICS, with_statistics

ACCEPTED = 0.7
TREES, DEPTH, ROWS_PER_TREE = 40, 3, 3000


@dataclass
class RuleEnsemble:
    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, of: str = "stats.") -> Column:
        """The probability of good quality, over the columns ``of`` + name."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule, of), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(values: dict[str, np.ndarray], y: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> list[Rule]:
    """The paths to all nodes of a tree that splits for the least squared error
    among a random half of the statistics."""
    rules: list[Rule] = []

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules.append(path)
        if len(path) == depth or len(rows) < 20 or y[rows].min() == y[rows].max():
            return
        best, gained = None, 1e-9
        for name in rng.permutation(sorted(values))[: (len(values) + 1) // 2].tolist():
            found = values[name][rows]
            cuts = cut_points(found)
            if not len(cuts):
                continue
            low = found[:, None] <= cuts
            n, good = low.sum(axis=0), (low * y[rows, None]).sum(axis=0)
            mean = y[rows].mean()
            gain = (good - n * mean) ** 2 * (1 / n + 1 / (len(rows) - n))
            if gain[k := int(gain.argmax())] > gained:
                best, gained = (name, float(cuts[k])), float(gain[k])
        if best:
            for above in (False, True):
                step = Condition(best[0], above, best[1])
                grow(rows[(values[best[0]][rows] > best[1]) == above], (*path, step))

    grow(np.arange(len(y)), ())
    return rules


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.002, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least mean logistic loss plus ``penalty``
    times the absolute weights, by accelerated proximal gradient steps."""
    n, width = x.shape
    with_one = np.hstack([x, np.ones((n, 1))])
    size = 4 / max(np.linalg.norm(with_one.T @ with_one / n, 2), 1e-9)
    w = ahead = np.zeros(width + 1)
    t = 1.0
    for _ in range(steps):
        slope = with_one.T @ (1 / (1 + np.exp(-np.clip(with_one @ ahead, -40, 40))) - y) / n
        new = ahead - size * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - size * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w[:-1], float(w[-1])


def fit_rule_ensemble(values: dict[str, np.ndarray], y: np.ndarray) -> RuleEnsemble:
    """Fits rules to labels ``y`` (1 good, 0 bad). Without rows every text
    scores a half; with labels of one kind only, near that kind."""
    if not len(y) or y.min() == y.max():
        return RuleEnsemble([], 0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
    rng, rules = np.random.default_rng(0), {}
    for _ in range(TREES):
        some = rng.integers(0, len(y), min(len(y), ROWS_PER_TREE))
        rules |= dict.fromkeys(tree_rules({k: v[some] for k, v in values.items()}, y[some], rng))
    found = [r for r in rules if 0 < rule_holds(r, values).sum() < len(y)]
    x = np.stack([rule_holds(r, values) for r in found], axis=1).astype(np.float64)
    weights, intercept = lasso_logistic(x, y.astype(np.float64))
    return RuleEnsemble([(r, float(w)) for r, w in zip(found, weights, strict=True) if abs(w) > 1e-6], intercept)


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Statistics and quality of the labelled documents, or of about ``most`` of
    them; so many short rows at most come to the driver."""
    known = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", most)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = with_statistics(rows).select("quality", "stats.*").orderBy(*STATISTICS, "quality").collect()
    return {s: np.array([r[s] for r in found]) for s in STATISTICS}, np.array([int(r["quality"]) for r in found])


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """``docs`` with quality_score (0 to 1) and quality_ok (at least
    ``ACCEPTED``). Null and empty texts are scored like any other, by
    statistics of zero. Other columns stay; these two are replaced."""
    measured = with_statistics(docs.drop("quality_score", "quality_ok"), text, "_stats")
    return (
        measured.withColumn("quality_score", model.score("_stats."))
        .withColumn("quality_ok", F.col("quality_score") >= ACCEPTED)
        .drop("_stats")
    )


def score_held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learns from the labels of all folds but one and scores all documents:
    doc_id, held_out, score, predicted."""
    model = fit_rule_ensemble(*labelled_statistics(docs, labels.where(fold("doc_id", folds) != held_out)))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        F.col("quality_score").alias("score"),
        F.col("quality_ok").cast("int").alias("predicted"),
    )
