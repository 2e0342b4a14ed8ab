"""Links between near-equal embedding vectors, by product quantisation.

Vectors lie in inverted lists around coarse centroids. What is left of a vector
after its centroid is stored as a short code, one centroid number for each part
of the space. A query looks up its distances to the codes in small tables, and
only vectors that these distances leave possible are compared exactly. A vector
knows how far its code is from itself, so the tables rule out no true link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.components import component_labels
from arcflow.llm.samples import bounded_sample
from arcflow.session import checkpoint_dir

MIN_COSINE = 0.93
#: Vectors that centroids are fitted on, about.
SAMPLE_VECTORS = 20_000
#: Vectors per list aimed at, and the most lists that the sample can support.
PER_LIST, MAX_LISTS = 512, 2048
PARTS, CODES = 8, 64
#: Members and queries of a list that one task compares.
BLOCK = 4096


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def fit_centres(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; an empty cluster keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(turns):
        of = nearest(x, centres)
        n = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass
class VectorIndex:
    centres: np.ndarray  # list x dimension
    codebooks: list[np.ndarray]  # for each part: code x dimensions of the part
    between: np.ndarray  # distances of the centres

    @staticmethod
    def fit(x: np.ndarray, lists: int) -> VectorIndex:
        centres = fit_centres(x, lists)
        left = x - centres[nearest(x, centres)]
        squares = (centres**2).sum(axis=1)
        between = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * centres @ centres.T))
        books = [fit_centres(part, CODES) for part in np.array_split(left, PARTS, axis=1)]
        return VectorIndex(centres, books, between)

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each is from what its code stands for."""
        parts = np.array_split(left, PARTS, axis=1)
        codes = np.stack([nearest(p, c) for p, c in zip(parts, self.codebooks, strict=True)], axis=1)
        meant = np.hstack([c[codes[:, k]] for k, c in enumerate(self.codebooks)])
        return codes, np.linalg.norm(left - meant, axis=1)

    def probes(self, x: np.ndarray, reach: float) -> list[np.ndarray]:
        """For each vector its own list first, then all that can hold a vector within ``reach``:
        those whose border is no farther away."""
        squares = (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        own = squares.argmin(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            border = (squares - squares[np.arange(len(x)), own][:, None]) / (2 * self.between[own])
        near = border <= reach + 1e-6
        near[np.arange(len(x)), own] = False
        return [np.append(o, np.flatnonzero(others)) for o, others in zip(own, near, strict=True)]

    def table_distances(self, queries: np.ndarray, centre: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded vectors of one list, by table look-up."""
        total = np.zeros((len(queries), len(codes)))
        for k, part in enumerate(np.array_split(queries - centre, PARTS, axis=1)):
            table = ((part[:, None] - self.codebooks[k][None]) ** 2).sum(axis=2)
            total += table[:, codes[:, k]]
        return np.sqrt(total)


def spanning_links(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to keep connected what they connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if (p := find(x)) != (q := find(y)):
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and digest of each vector; the digest is null for vectors
    that link with nothing, also those of another length than most."""
    sizes = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0

    @F.pandas_udf("binary")
    def digest(labels: pd.Series, embeddings: pd.Series) -> pd.Series:
        out = []
        for label, e in zip(labels, embeddings, strict=True):
            x = np.array([] if e is None else e, np.float64)
            good = len(x) == width and not pd.isna(label) and np.isfinite(x).all() and x.any()
            out.append(hashlib.blake2b(f"{int(label)} ".encode() + x.tobytes(), digest_size=16).digest() if good else None)
        return pd.Series(out, dtype=object)

    return vectors.select("vec_id", "label", "embedding", digest("label", "embedding").alias("digest"))


ENTRY = "id long, label int, list int, query boolean, copies long, vector binary, codes binary, error double"


def _entries(classes: DataFrame, index: VectorIndex, reach: float) -> DataFrame:
    """Each distinct vector once as a member of its list, and as a query in
    every list that it probes."""
    sent = classes.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = sent.value
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.iloc[at : at + 1024]
                raw = np.stack(batch["embedding"].to_list())
                x = raw.astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                probes = index.probes(x, reach)
                own = np.array([p[0] for p in probes])
                codes, error = index.encode(x - index.centres[own])
                rows = []
                for k, (i, label, copies) in enumerate(zip(batch["id"], batch["label"], batch["copies"], strict=True)):
                    vector = raw[k].tobytes()
                    rows.append((i, label, own[k], False, copies, vector, codes[k].astype(np.uint8).tobytes(), error[k]))
                    rows += [(i, label, p, True, copies, vector, None, 0.0) for p in probes[k]]
                yield pd.DataFrame(rows, columns=["id", "label", "list", "query", "copies", "vector", "codes", "error"])

    return classes.select("id", "label", "copies", "embedding").mapInPandas(place, ENTRY)


def _compare(entries: DataFrame, index: VectorIndex, reach: float, min_cosine: float) -> DataFrame:
    """Rows (id, n): links of a query in one list; rows (a, b): links enough to
    connect what is connected there. Large lists are compared in blocks."""
    sizes = entries.groupBy("label", "list").agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK).cast("int").alias("m_blocks"),
        F.ceil(F.count_if("query") / BLOCK).cast("int").alias("q_blocks"),
    )
    own = F.when(F.col("query"), F.pmod(F.xxhash64("id"), F.col("q_blocks"))).otherwise(F.pmod(F.xxhash64("id"), F.col("m_blocks")))
    others = F.when(F.col("query"), F.col("m_blocks")).otherwise(F.col("q_blocks"))
    dealt = (
        entries.join(sizes.where("m_blocks > 0"), ["label", "list"])
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), others - 1))})
        .withColumns(
            {
                "m_block": F.when(F.col("query"), F.col("other")).otherwise(F.col("own")),
                "q_block": F.when(F.col("query"), F.col("own")).otherwise(F.col("other")),
            }
        )
        .drop("own", "other", "m_blocks", "q_blocks")
    )
    sent = entries.sparkSession.sparkContext.broadcast(index)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        index, queries, members = sent.value, block[block["query"]], block[~block["query"]]
        counts, links = [], []
        if len(queries) and len(members):
            kind = f"f{len(block['vector'].iloc[0]) // index.centres.shape[1]}"  # as stored, so mostly four bytes
            m, q = (np.stack([np.frombuffer(v, kind) for v in part["vector"]]).astype(np.float64) for part in (members, queries))
            m_size, q_size = np.linalg.norm(m, axis=1), np.linalg.norm(q, axis=1)
            codes = np.stack([np.frombuffer(c, np.uint8) for c in members["codes"]])
            within = reach + members["error"].to_numpy() + 1e-6
            m_ids, q_ids, copies = members["id"].to_numpy(), queries["id"].to_numpy(), members["copies"].to_numpy()
            centre = index.centres[int(block["list"].iloc[0])]
            for at in range(0, len(q), 128):
                units = q[at : at + 128] / q_size[at : at + 128, None]
                i, j = np.nonzero(index.table_distances(units, centre, codes) <= within)
                i += at
                linked = np.zeros(len(i), bool)
                for k in range(0, len(i), 65_536):
                    some = slice(k, k + 65_536)
                    dots = np.einsum("ij,ij->i", q[i[some]], m[j[some]])
                    linked[some] = dots / (q_size[i[some]] * m_size[j[some]]) >= min_cosine
                linked &= q_ids[i] != m_ids[j]
                i, j = i[linked], j[linked]
                n = np.bincount(i, weights=copies[j], minlength=len(q)).astype(np.int64)
                counts += [(q_ids[k], n[k], None, None) for k in np.flatnonzero(n).tolist()]
                links += spanning_links(q_ids[i], m_ids[j])
        rows = counts + [(None, None, a, b) for a, b in spanning_links(*np.array(links or np.zeros((0, 2), np.int64)).T)]
        return pd.DataFrame(rows, columns=["id", "n", "a", "b"]).astype("Int64")

    return dealt.groupBy("label", "list", "m_block", "q_block").applyInPandas(compare, "id long, n long, a long, b long")


def vector_link_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, label, embedding): vec_id, n_links,
    component_id and kept.

    Vectors link if their labels are equal and their cosine is at least
    ``min_cosine``. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id that links reach, and kept marks the
    vector of that id. Vectors without a label, null or zero ones and those with
    a component that is null or not finite link with nothing, nor do those of another
    length than most. No link is lost: every list that can hold one is probed.
    """
    checkpoint_dir(vectors.sparkSession)
    keyed = _usable(vectors)
    classes = (
        keyed.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    reach = float(np.sqrt(2 - 2 * min_cosine))
    rows = bounded_sample(classes, "id", SAMPLE_VECTORS).select("embedding").orderBy("id").collect()
    found = classes.select("digest", "id", "copies")
    if rows:
        sample = np.array([r[0] for r in rows], np.float64)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        # Labels are searched apart, so the largest one says how many lists are of use.
        largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
        index = VectorIndex.fit(sample, int(np.clip(largest // PER_LIST, 1, MAX_LISTS)))
        compared = _compare(_entries(classes, index, reach), index, reach, min_cosine).checkpoint()
        counts = compared.where("id IS NOT NULL").groupBy("id").agg(F.sum("n").alias("n"))
        labels = component_labels(compared.where("a IS NOT NULL").select("a", "b"))
        found = found.join(counts, "id", "left").join(labels, "id", "left")
    else:
        found = found.withColumns({"n": F.lit(0), "component_id": F.col("id")})
    return (
        keyed.select("vec_id", "digest").join(found, "digest", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
