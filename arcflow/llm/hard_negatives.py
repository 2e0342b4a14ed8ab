"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are the rows most like it that share its label. A hard negative
has another label and scores nearly as high as a positive: within a window
below the positive's score.

Candidates lie in blocks, with a list for each dimension that is sorted by the
component. An anchor reads the lists from their upper or lower ends, by the signs of its own
components, and scores each new row that it meets. What it has not met scores no more than
a row with all the components read last. Once this threshold falls strictly below
the last score that each window needs, the block can hold nothing better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import checkpoint_dir

#: Components are scored as whole numbers of this part of one.
SCALE = 256
#: Candidates and anchors that one task compares.
BLOCK, ANCHORS = 16_384, 4096
#: A negative scores at least and at most so many percent of the positive.
LOWEST, HIGHEST = 50, 95


@dataclass
class SortedLists:
    """A block of candidates with its sorted lists."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def threshold(self, anchor: np.ndarray, depth: int) -> float:
        """The most that a row can score that is not among the first ``depth`` of any list."""
        return np.where(anchor > 0, self.values[-depth], self.values[depth - 1]) @ anchor

    def first(self, scores: np.ndarray, rows: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
        """The best k of ``rows`` with scores from ``low`` to ``high``; of equal ones the smaller ids."""
        rows = rows[(scores[rows] >= low) & (scores[rows] <= high)]
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        return rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int):
        """Scores of the rows met and the best k rows of each window, or None as soon as
        reading on would cost more than meeting every row."""
        n, up = len(self.ids), anchor > 0
        deepest = n // max(1, len(anchor))
        # No window's last score lies above the window.
        if deepest < 1 or self.threshold(anchor, deepest) >= min(high for _, high in windows):
            return None
        met, scores, read = np.zeros(n, bool), np.zeros(n, anchor.dtype), 0
        while read < deepest:
            depth = min(max(16, 4 * read), deepest)
            rows = np.concatenate([self.order[n - depth : n - read, up].ravel(), self.order[read:depth, ~up].ravel()])
            rows = np.unique(rows[~met[rows]])
            met[rows], scores[rows], read = True, self.vectors[rows] @ anchor, depth
            some = np.flatnonzero(met & allowed)
            best = [self.first(scores, some, low, high, k) for low, high in windows]
            needed = [scores[b[-1]] if len(b) == k else low for b, (low, _) in zip(best, windows, strict=True)]
            if self.threshold(anchor, depth) < min(needed):
                return scores, best
        return None


def _vectors(column: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a score."""
    width = max(map(len, column))
    out = np.zeros((len(column), width), np.int64)
    for k, v in enumerate(column):
        out[k, : len(v)] = v
    return out


def best_in_block(members: pd.DataFrame, anchors: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The best k members in each window of each anchor: anchor_id, positive_id, id, score.
    ``members`` have id, label and vector, ``anchors`` also the arrays positives, low and high."""
    both = _vectors(pd.concat([members["vector"], anchors["vector"]]))
    largest = float(np.abs(both).max(initial=0))
    if largest * largest * both.shape[1] < 2**53:
        both = both.astype(np.float64)  # still exact, and faster
    lists = SortedLists(members["id"].to_numpy(), both[: len(members)])
    labels, own = members["label"].to_numpy(), both[len(members) :]
    found = []

    def keep(row, scores: np.ndarray, best: list[np.ndarray]) -> None:
        for positive, some in zip(row.positives, best, strict=True):
            found.append(pd.DataFrame({"anchor_id": row.id, "positive_id": positive, "id": lists.ids[some], "score": scores[some]}))

    def allowed(row) -> np.ndarray:
        return (labels == row.label) & (lists.ids != row.id) if same_label else labels != row.label

    rows = list(anchors.itertuples())
    rest = []
    for at, row in enumerate(rows):
        if (result := lists.search(own[at], allowed(row), list(zip(row.low, row.high, strict=True)), k)) is None:
            rest.append(at)
        else:
            keep(row, *result)
    for start in range(0, len(rest), 128):
        some = rest[start : start + 128]
        for at, scores in zip(some, own[some] @ lists.vectors.T, strict=True):
            could = np.flatnonzero(allowed(rows[at]))
            windows = zip(rows[at].low, rows[at].high, strict=True)
            keep(rows[at], scores, [lists.first(scores, could, low, high, k) for low, high in windows])
    columns = ["anchor_id", "positive_id", "id", "score"]
    return pd.concat(found)[columns].astype("int64") if found else pd.DataFrame(columns=columns, dtype="int64")


def _best(members: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best k rows in each window of each anchor, from all blocks. Labels of any size
    are cut into blocks, so that no task compares more than one block with another."""
    by = ["label"] if same_label else []
    if same_label:
        count = lambda t, name, most: t.groupBy("label").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
        sizes = count(members, "m_blocks", BLOCK).join(count(anchors, "a_blocks", ANCHORS), "label")
        members, anchors = members.join(sizes, "label"), anchors.join(sizes, "label")
    else:
        blocks = {"m_blocks": F.lit(-(-members.count() // BLOCK)), "a_blocks": F.lit(-(-anchors.count() // ANCHORS))}
        members, anchors = members.withColumns(blocks), anchors.withColumns(blocks)

    def deal(rows: DataFrame, own: str, other: str, is_anchor: bool) -> DataFrame:
        empty = F.lit(None).cast("array<double>")
        return rows.select(
            F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.greatest(F.col(f"{other}_blocks"), F.lit(1)) - 1)).alias(other),
            "id", "label", "vector",
            *(("positives", "low", "high") if is_anchor else (F.lit(None).cast("array<long>").alias("positives"), empty.alias("low"), empty.alias("high"))),
        )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        is_anchor = cell["positives"].notna()
        if is_anchor.all() or not is_anchor.any():
            return pd.DataFrame(columns=["anchor_id", "positive_id", "id", "score"], dtype="int64")
        return best_in_block(cell[~is_anchor], cell[is_anchor], k, same_label)

    cells = deal(members, "m", "a", False).unionByName(deal(anchors, "a", "m", True))
    found = cells.groupBy(*by, "m", "a").applyInPandas(compare, "anchor_id long, positive_id long, id long, score long")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def scorable(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """id, label and whole-number vector of the rows of ``rows`` (vec_id, label, embedding) that
    have all three, with finite components only; one for each vec_id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(F.col("vec_id").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")
    )


def hard_negatives(
    rows: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3, scale: int = SCALE
) -> DataFrame:
    """Triples for training from ``rows`` (vec_id, label, embedding): anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Anchors are the rows that the condition ``anchors`` names. A score is the inner product of
    two vectors whose components are rounded down to whole numbers of 1/``scale``; equal
    scores are ordered by vec_id. Each anchor has its first ``positives`` rows of its own label, and
    each of these the first ``negatives`` rows of other labels with a score of 50 to 95 percent of its own.

    Rows without a vec_id, label or vector, or with a component that is null or not
    finite, take no part. Of rows with the same vec_id one counts. Missing components of
    shorter vectors count as zero. Scores must fit into 64 bits. An empty table gives no rows.
    """
    checkpoint_dir(rows.sparkSession)
    usable = scorable(rows, scale).checkpoint()
    chosen = usable.withColumn("vec_id", F.col("id")).where(anchors).drop("vec_id")
    one = lambda value, kind: F.array(F.lit(value).cast(kind))
    open_window = {"positives": one(0, "long"), "low": one("-inf", "double"), "high": one("inf", "double")}
    like = _best(usable, chosen.withColumns(open_window), positives, same_label=True)
    like = like.select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Percentages of whole scores, as the whole numbers between them.
    window = F.struct(
        "positive_id",
        F.ceil(F.col("positive_score") * LOWEST / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * HIGHEST / 100).cast("double").alias("high"),
    )
    windows = like.groupBy("id").agg(F.collect_list(window).alias("w"))
    asked = chosen.join(windows, "id").select("id", "label", "vector", F.col("w.positive_id").alias("positives"), "w.low", "w.high")
    unlike = _best(usable, asked, negatives, same_label=False)
    return unlike.join(like.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
