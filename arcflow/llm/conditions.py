"""Threshold conditions over numeric statistics, the parts of learned rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # value > threshold, else value <= threshold
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.feature]
        return found > self.threshold if self.above else found <= self.threshold

    def column(self, of: str = "") -> Column:
        found = F.col(of + self.feature)
        return found > F.lit(self.threshold) if self.above else found <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def rule_holds(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule))


def rule_column(rule: Rule, of: str = "") -> Column:
    return reduce(lambda a, b: a & b, (c.column(of) for c in rule))


def cut_points(values: np.ndarray, most: int = 32) -> np.ndarray:
    """Thresholds between distinct values, at about even shares of the rows."""
    found = np.unique(np.quantile(values, np.linspace(0, 1, most + 2)[1:-1], method="lower"))
    return found[found < values.max()]
