"""Finding passages of benchmark items in documents.

An item's windows are its runs of ten words (or all its words, if fewer). A document
that holds a window holds every shingle of it, so one of them is enough to find it:
the shingles are ordered by how often they occur in all documents, and the rarest
one of each window is its prefix in a set join. Where a document has such a shingle,
the window around it must lie within the document; what passes this is
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.shingles import mixed, word_starts_and_hashes
from arcflow.session import checkpoint_dir

#: Words of a window, and of the shingles that are joined.
WINDOW, SHINGLE = 10, 4
#: Windows that one pass over the documents looks for: about 60 MB to broadcast. More
#: windows take more passes.
WINDOWS_PER_PASS = 200_000
#: Bytes of text that are read at a time, and candidates that are compared at a time.
BLOCK_BYTES, CANDIDATES = 1 << 19, 1 << 20
#: A-Z in lower case, and a space for all ASCII characters but digits and letters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for an empty benchmark: no text keeps this character.
NEVER_FOUND = (None, b"\x01")
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, from the hashes of the words."""
    found = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        found += words[k : k + len(found)] * _PLACES[k]
    return mixed(found)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of ``benchmark`` (item_id, text): item_id as text and the
    words of the window, parted by spaces. Items without a word have none."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = words_of(text)
                rows += [(item, b" ".join(words[k : k + window])) for k in range(max(1, len(words) - window + 1)) if words]
            yield pd.DataFrame(rows, columns=["item_id", "words"], dtype=object)

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInPandas(cut, "item_id string, words binary").distinct()


@dataclass
class WordBlock:
    """Some documents' words: one after another, as hashes and as text."""

    raw: bytes
    starts: np.ndarray  # first byte of each word, and the end of the text
    hashes: np.ndarray
    firsts: np.ndarray  # first word of each document, and the number of words

    @staticmethod
    def read(texts: list[str | None]) -> Iterator[WordBlock]:
        """The texts in blocks of bounded size; a longer text is a block."""
        some, size = [], 0
        for k, text in enumerate(texts):
            some.append((text or "").encode("utf-8", "replace").translate(WORD_BYTES))
            size += len(some[-1])
            if size > BLOCK_BYTES or k == len(texts) - 1:
                raw = b" ".join([*some, b""]) or b" "
                starts, hashes = word_starts_and_hashes(np.frombuffer(raw, np.uint8))
                ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in some]))
                yield WordBlock(raw, np.append(starts, len(raw)), hashes, np.append(0, ends))
                some, size = [], 0


class Shingles:
    """A set of shingles of several widths, to look up in texts."""

    def __init__(self, widths: np.ndarray, hashes: np.ndarray):
        self.widths = np.unique(widths).tolist()
        self.hashes = np.sort(hashes)
        # Most shingles of a text fail this first test.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known shingles among ``words``, and which they are."""
        places, which = [], []
        for width in self.widths:
            found = shingle_hashes(words, width)
            at = np.flatnonzero(self.seen[found >> np.uint64(42)])
            k = np.searchsorted(self.hashes, found[at]).clip(max=len(self.hashes) - 1)
            known = self.hashes[k] == found[at]
            places.append(at[known])
            which.append(k[known])
        return np.concatenate(places), np.concatenate(which)


class WindowIndex:
    """Windows by their rarest shingle."""

    def __init__(self, windows: list[tuple[str | None, bytes]]):
        items: dict[bytes, list[str | None]] = {}
        for item, words in windows:
            items.setdefault(words, []).append(item)
        self.texts, self.items = list(items), list(items.values())
        self.sizes = np.array([t.count(b" ") + 1 for t in self.texts])
        _, hashes = word_starts_and_hashes(np.frombuffer(b" ".join([*self.texts, b""]), np.uint8))
        firsts = np.cumsum(self.sizes) - self.sizes
        self.words = np.zeros((len(self.texts), self.sizes.max()), np.uint64)
        for k in range(self.words.shape[1]):
            has = self.sizes > k
            self.words[has, k] = hashes[firsts[has] + k]
        #: For each window and offset the shingle that starts there; 0 past the last.
        self.widths = np.minimum(self.sizes, SHINGLE)
        self.shingles = np.zeros_like(self.words)
        for width in np.unique(self.widths).tolist():
            found = np.append(shingle_hashes(hashes, width), np.zeros(width, np.uint64))
            for k in range(self.words.shape[1] - width + 1):
                has = (self.widths == width) & (self.sizes - width >= k)
                self.shingles[has, k] = found[firsts[has] + k]
        inside = np.arange(self.words.shape[1])[None, :] <= (self.sizes - self.widths)[:, None]
        self.inside = inside
        self.all = Shingles(self.widths, np.unique(self.shingles[inside]))

    def order_by(self, counts: np.ndarray) -> None:
        """Chooses each window's prefix: its shingle with the least of ``counts``,
        which has one number for each of ``all.hashes``."""
        of = counts[np.searchsorted(self.all.hashes, self.shingles).clip(max=len(counts) - 1)]
        offsets = np.where(self.inside, of, np.iinfo(np.int64).max).argmin(axis=1)
        prefixes = self.shingles[np.arange(len(offsets)), offsets]
        self.by_prefix = np.argsort(prefixes, kind="stable")
        self.offsets = offsets
        known, self.first, self.n = np.unique(prefixes[self.by_prefix], return_index=True, return_counts=True)
        self.prefixes = Shingles(self.widths, known)
        del self.all, self.shingles, self.inside

    def find(self, block: WordBlock) -> Iterator[tuple[int, int, int, int]]:
        """Each window in the block's documents: document, window, first word and the
        word after the last, counted from the start of the block."""
        places, which = self.prefixes.find(block.hashes)
        parts = 1 + int(self.n[which].sum()) // CANDIDATES
        for place, k in zip(np.array_split(places, parts), np.array_split(which, parts), strict=True):
            n = self.n[k]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.by_prefix[np.repeat(self.first[k], n) + inner]
            doc = np.repeat(np.searchsorted(block.firsts, place, "right") - 1, n)
            start = np.repeat(place, n) - self.offsets[window]
            end = start + self.sizes[window]
            fits = (start >= block.firsts[doc]) & (end <= block.firsts[doc + 1])
            doc, window, start, end = doc[fits], window[fits], start[fits], end[fits]
            for j in range(self.words.shape[1]):
                # The last word again where the window has no further one.
                at = np.minimum(start + j, end - 1)
                same = (block.hashes[at] == self.words[window, j]) | (start + j >= end)
                doc, window, start, end = doc[same], window[same], start[same], end[same]
            for d, w, s, e in zip(doc.tolist(), window.tolist(), start.tolist(), end.tolist(), strict=True):
                if b" ".join(block.raw[block.starts[s] : block.starts[e]].split()) == self.texts[w]:
                    yield d, w, s, e


def _shingle_counts(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """How often each of the index's shingles occurs in ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(index.all)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        totals = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for block in WordBlock.read(batch["text"].tolist()):
                totals += np.bincount(known.find(block.hashes)[1], minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pd.DataFrame({"k": some, "n": totals[some]})

    counts = np.zeros(len(index.all.hashes), np.int64)
    for k, n in docs.select("text").mapInPandas(count, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        counts[k] = n
    return counts


def _found(docs: DataFrame, index: WindowIndex) -> DataFrame:
    """Per row of ``docs`` (doc_id as text, digest, text) what the index finds in it."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = sent.value
        for batch in batches:
            n_words, spans, items = [], [], []
            for block in WordBlock.read(batch["text"].tolist()):
                base, firsts = len(n_words), block.firsts.tolist()
                n_words += np.diff(block.firsts).tolist()
                spans += [[] for _ in firsts[1:]]
                items += [set() for _ in firsts[1:]]
                for doc, window, start, end in sorted(index.find(block), key=lambda f: f[2]):
                    start, end, own = start - firsts[doc], end - firsts[doc], spans[base + doc]
                    if own and start <= own[-1][1]:
                        own[-1][1] = max(end, own[-1][1])
                    else:
                        own.append([start, end])
                    items[base + doc].update(i for i in index.items[window] if i is not None)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy(),
                    "digest": batch["digest"].to_numpy(),
                    "n_words": n_words,
                    "spans": spans,
                    "items": [sorted(i) for i in items],
                }
            )

    return docs.mapInPandas(search, "doc_id string, digest long, n_words long, spans array<array<long>>, items array<string>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, ``spans`` and ``item_ids``.

    ``spans`` are the runs of words, from ``start`` up to ``end`` (from 0), that belong to a
    window of ``benchmark`` (item_id, text); they may overlap. ``item_ids`` are the items,
    as text and sorted. A null or empty text has no words and no spans, and neither
    has any text if the benchmark is empty. Passages of an item without an id are
    found, but name no item. Repeated rows are found each time; other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark).checkpoint()
    passes = max(1, -(-windows.count() // per_pass))
    own_type = docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("digest"), "text")
    found = None
    for k in range(passes):
        some = windows.where(F.pmod(F.xxhash64("words", "item_id"), F.lit(passes)) == k).collect()
        index = WindowIndex([(r["item_id"], bytes(r["words"])) for r in some] or [NEVER_FOUND])
        index.order_by(_shingle_counts(docs, index))
        found = _found(docs, index) if found is None else found.union(_found(docs, index))
    if passes > 1:
        # Every pass has found something else in the same rows.
        rows = found.groupBy("doc_id", "digest", "n_words").agg(
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.count("*").alias("n"),
        )
        found = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / passes).cast("int"))))
    spans = F.transform("spans", lambda s: F.struct(s[0].alias("start"), s[1].alias("end")))
    return found.select(
        F.col("doc_id").cast(own_type), "n_words", spans.alias("spans"), F.col("items").alias("item_ids")
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words within a found passage), n_items,
    the SHA-256 of the item ids (sorted as text, joined by commas) and whether the
    document is contaminated, that is, has any such word."""
    counted = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda sum, s: F.struct(
            (sum["hit"] + F.greatest(s["end"] - F.greatest(s["start"], sum["upto"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], sum["upto"]).alias("upto"),
        ),
    )["hit"]
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        counted.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
