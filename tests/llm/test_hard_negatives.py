"""Hard negatives against brute force. All vectors are made up."""

import math
import random

import numpy as np

from arcflow.llm import hard_negatives as module
from arcflow.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, every):
    whole = {}
    for i, label, v, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != a and whole[i][0] == label][:5]:
            near = [i for i in ranked if whole[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])}
    return out


def made_up_rows(n, width, rng, spread):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [
        (i, int(rng.random() ** 3 * 4), [x / width**0.5 + rng.gauss(0, spread) for x in rng.choice(centres)], "x")
        for i in range(n)
    ]


def test_triples_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = made_up_rows(400, 6, rng, 0.1)
    rows += [(1000 + i, k % 3, rows[5][2], "x") for i, k in enumerate(range(30))]  # ties
    rows += [(2000, None, [1.0] * 6, "x"), (2010, 1, None, "x"), (2020, 1, [math.nan] * 6, "x"), (2030, 1, [None] * 6, "x")]
    rows += [(2040, 1, [0.0] * 6, "x"), (2050, 2, [1.0, 2.0], "x"), (2060, 77, [-0.5] * 6, "x"), (2070, 1, [math.inf] * 6, "x")]
    table = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    want = expected(rows, 10)
    assert len(want) > 300
    found = hard_negatives(table, "vec_id % 10 = 0").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    monkeypatch.setattr(module, "BLOCK", 64)
    monkeypatch.setattr(module, "ANCHORS", 16)
    assert set(map(tuple, hard_negatives(table, "vec_id % 10 = 0").collect())) == want


def test_the_threshold_stops_early_and_loses_nothing():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (4000, 3)).astype(float)
    lists = SortedLists(np.arange(4000), vectors)
    stopped = 0
    for anchor in vectors[:100]:
        scores = vectors @ anchor
        windows = [(-np.inf, np.inf), (0.5 * scores.max(), 0.9 * scores.max())]
        result = lists.search(anchor, np.ones(4000, bool), windows, 4)
        if result is not None:
            stopped += 1
            for found, (low, high) in zip(result[1], windows, strict=True):
                inside = [i for i in np.lexsort((np.arange(4000), -scores)) if low <= scores[i] <= high]
                assert found.tolist() == inside[:4]
    assert stopped > 50


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "vectors"))
    assert hard_negatives(spark.read.parquet(str(tmp_path / "vectors"))).collect() == []
