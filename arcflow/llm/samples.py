"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a model is fitted on, about.
SAMPLE_ROWS = 20_000


def fold(column: str, folds: int) -> Column:
    """The fold of a row, from 0: the CRC-32 of its key as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def even_share(counts: list[int], most: int) -> int:
    """The most rows that each group may give so that all give ``most`` at most;
    at least one."""
    left = most
    for k, n in enumerate(sorted(counts)):
        if n * (len(counts) - k) > left:
            return max(1, left // (len(counts) - k))
        left -= n
    return max([1, *counts])


def bounded_sample_of_each(rows: DataFrame, by: str, key: str, most: int = SAMPLE_ROWS) -> DataFrame:
    """All of ``rows``, or about ``most`` of them chosen by a hash of ``key``,
    with small groups of equal ``by`` whole and about as many rows of each other
    group."""
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    each = even_share(list(counts.values()), most)
    shares = [F.lit(x) for group, n in counts.items() if n > each for x in (group, int(each / n * 1_000_000_000))]
    if not shares:
        return rows
    share = F.coalesce(F.create_map(*shares)[F.col(by)], F.lit(1_000_000_000))
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000_000)) < share)


def bounded_sample(rows: DataFrame, key: str, most: int = SAMPLE_ROWS) -> DataFrame:
    """All of ``rows``, or about ``most`` of them chosen by a hash of ``key``.
    Counting reads no column but those that ``rows`` filters by."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
