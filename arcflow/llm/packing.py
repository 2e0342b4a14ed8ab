"""Packing tokenized documents into training sequences of fixed length.

Documents are dealt to partitions of bounded size, evenly by length, and packed there by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that a
partition's documents need. A partition that meets its bound is certified and
done; from the others the emptiest sequences are taken apart, and their
documents are dealt anew and packed together, until the rest fits into one
partition.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.byte_bpe import byte_symbols
from arcflow.llm.pieces import SpecialSplitter, library_tokenizer, read_tokenizer
from arcflow.session import checkpoint_dir

#: Pieces that one task packs.
PIECES_PER_PARTITION = 8192
#: The byte-level pre-tokenizer, and the pattern of its words.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{500}")
PIECE_SCHEMA = "doc_id string, piece int, start long, length long, ids_crc32 long"


class DocumentIds:
    """The ``tokenizers`` library's ids of whole texts, as little-endian unsigned
    32-bit integers.

    Where a token's id tells when it is merged, as in most byte-level BPE
    vocabularies, ``tiktoken`` finds the same ids in much less time.
    """

    def __init__(self, tokenizer_json: str):
        self.special = SpecialSplitter(tokenizer_json)
        self.library = library_tokenizer(tokenizer_json)
        parts = json.loads(tokenizer_json)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        self.by_rank = None
        if parts["pre_tokenizer"] == BYTE_LEVEL and not parts["normalizer"] and all(vocab[t] == 256 + k for k, t in enumerate(joined)):
            byte = byte_symbols()
            ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocab.items() if t not in self.special.ids}
            self.by_rank = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def _ordinary(self, text: str) -> bytes:
        # The pattern's look-ahead takes the square of the length of white space.
        if self.by_rank and not LONG_SPACE.search(text):
            return self.by_rank.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts = self.special.split(text)
        return b"".join(self.special.ids[p].to_bytes(4, "little") if k % 2 else self._ordinary(p) for k, p in enumerate(parts))


@lru_cache(maxsize=2)
def document_ids(tokenizer_json: str) -> DocumentIds:
    return DocumentIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of each document's ids, ``end_id`` after its last one.

    Documents of up to ``capacity`` ids are one piece. Longer ones are cut into
    pieces of ``capacity``, of which the first may be shorter. A null text is
    an empty document: one piece that holds ``end_id`` alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = document_ids(sent.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end_id.to_bytes(4, "little")
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for k, (start, stop) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    rows.append((doc_id, k, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids go as text, since pandas makes inexact numbers of whole ones among nulls.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECE_SCHEMA)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need.

    A dual feasible function maps lengths so that what fits into a bin still
    fits; the mapped total over the capacity is then a bound. Two families are
    tried: one rounds lengths near the capacity up to it and drops as short
    ones, the other rounds to multiples of a k-th of the capacity.
    """
    of_length = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    n_upto, sum_upto = np.cumsum(of_length), np.cumsum(of_length * sizes)
    short = np.arange(1, capacity // 2 + 1)
    middle = sum_upto[capacity - short] - sum_upto[short - 1]
    totals = [int(sum_upto[-1]), int((middle + capacity * (n_upto[-1] - n_upto[capacity - short])).max())]
    bound = max(-(-t // capacity) for t in totals)
    for k in range(1, 33):
        exact = (k + 1) * sizes % capacity == 0
        mapped = np.where(exact, k * sizes, (k + 1) * sizes // capacity * capacity)
        bound = max(bound, -(-int((of_length * mapped).sum()) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: bin and offset of each length, and what stays free
    in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = left = room - length
        if left:
            with_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets, free


def pack_pieces(pieces: DataFrame, capacity: int = 2048, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences of
    ``capacity`` tokens as the method finds.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; other columns
    are kept. Offsets within a sequence have no gaps. Repeated rows are packed
    as often as they occur. An empty table gives an empty one. The work rests
    on checkpoints, so a lost executor costs no earlier round.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    # A sequence is named by the row that opens it.
    rows = pieces.drop("sequence_id", "offset").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    full = rows.where(F.col("length") == capacity).select(
        "*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    todo, done = rows.where(F.col("length") < capacity), [full]
    schema = todo.schema.add("sequence_id", "long").add("offset", "long").add("packed", "boolean")
    while n := todo.count():
        parts = -(-n // per_partition)

        def pack(part: pd.DataFrame) -> pd.DataFrame:
            part = part.drop(columns="part")
            lengths = part["length"].to_numpy()
            bins, offsets, free = best_fit(lengths, capacity)
            first = np.zeros(len(free), np.int64)
            first[bins[offsets == 0]] = part["row"].to_numpy()[offsets == 0]
            above = len(free) - least_bins(lengths, capacity)
            packed = np.ones(len(free), bool)
            if above and parts > 1:
                # At most half, so that every turn leaves less to pack.
                n_open = min(max(4 * above, len(free) // 16), len(free) // 2)
                packed[np.argsort(free, kind="stable")[len(free) - n_open :]] = False
            return part.assign(sequence_id=first[bins], offset=offsets, packed=packed[bins])

        # Neighbours in length go to different parts, so that each part has the
        # mix of lengths of the whole and none is short of small documents.
        ordered = todo.repartitionByRange("length", "row").sortWithinPartitions("length", "row")
        dealt = ordered.withColumn("part", F.monotonically_increasing_id() % parts)
        packed = dealt.groupBy("part").applyInPandas(pack, schema).checkpoint()
        done.append(packed.where("packed").drop("packed"))
        todo = packed.where("not packed").drop("packed", "sequence_id", "offset")
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("row")


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and packs the pieces: doc_id, piece,
    start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)
