"""Byte-pair encoding and decoding of whole texts.

A word is merged with a segment tree over the ranks of its adjacent pairs. The
root holds the leftmost pair of lowest rank; a merge changes at most three
leaves, each in logarithmic time, so a "word" of a million characters costs
n log n steps and not n squared.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.pieces import (
    Remembered,
    SpecialSplitter,
    encode_by_pieces,
    library_tokenizer,
    read_tokenizer,
)

NO_MERGE = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: the byte's own character where it is printable, else the
    next free one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merges adjacent symbols, lowest rank first and leftmost among equals,
    until no pair can merge. ``merges``: pair -> (rank, merged symbol)."""
    n = len(symbols)
    if n < 2:
        return symbols
    leaves = 1 << (n - 1).bit_length()
    # A node holds rank * leaves + position, so the smallest is the leftmost
    # pair of lowest rank and names its place.
    tree = [NO_MERGE] * (2 * leaves)
    for i in range(n - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            tree[leaves + i] = found[0] * leaves + i
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            least = value if value < other else other
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = value = least

    def ranked(i: int, j: int) -> int:
        found = merges.get((symbols[i], symbols[j])) if j < n else None
        return found[0] * leaves + i if found else NO_MERGE

    while (root := tree[1]) != NO_MERGE:
        i = root % leaves
        j = after[i]
        symbols[i] = merges[symbols[i], symbols[j]][1]
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        put(j, NO_MERGE)
        put(i, ranked(i, k))
        if before[i] >= 0:
            put(before[i], ranked(before[i], i))
    return [s for s in symbols if s >= 0]


class ByteBpe:
    """Encoder and decoder of a byte-level BPE vocabulary (a ``tokenizers``
    file); ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        self.vocab = vocab
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        self.special = SpecialSplitter(tokenizer_json)
        self.pre_tokenize = library_tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.ids_of = Remembered(self._encode_piece, self._encode_word)
        of_symbol = byte_symbols()
        self.id_of_byte = {b: vocab[c] for c, b in of_symbol.items()}
        self.bytes_of = {i: bytes(map(of_symbol.__getitem__, token)) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.ids.items()}

    def _encode_piece(self, piece: str) -> bytes:
        words = self.pre_tokenize(piece)
        if len(words) > 1:
            return b"".join([self.ids_of[piece[start:stop]] for _, (start, stop) in words])
        return self._encode_word(piece)

    def _encode_word(self, word: str) -> bytes:
        symbols = [self.id_of_byte[b] for b in word.encode()]
        return array("I", merge_word(symbols, self.merges)).tobytes()

    def encode(self, text: str) -> bytes:
        return encode_by_pieces(text, self.special, self.ids_of)

    def decode(self, ids: bytes) -> str:
        """Bytes that are no valid UTF-8 become U+FFFD."""
        found = map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(found).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a binary column ``ids``: the token ids of ``text`` as
    little-endian unsigned 32-bit integers.

    A null or empty text gives empty ids; special strings inside a text give
    their special ids. Rows and other columns stay as they are, and a column
    named like ``ids`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(sent.value)
        for texts in batches:
            yield pd.Series([bpe.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a string column ``text`` decoded from ``ids`` as
    ``encode_texts`` writes them; null ids decode to an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(sent.value)
        for found in batches:
            yield pd.Series([bpe.decode(i or b"") for i in found], dtype=object)

    return docs.withColumn(text, decode(F.col(ids)))


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens and the SHA-256 of its ids and of
    the text decoded from them, to compare encodings without storing them."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return decode_ids(encoded, tokenizer_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
