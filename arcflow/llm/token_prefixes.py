"""Exact token counts of texts and of all their prefixes.

Dynamic programming over a word's prefixes finds, for each of them, the last
token of its encoding: the one token that ends there and that byte-pair merging
keeps apart from the last token of what stands before it. A prefix then has one
token more than the shorter one. The counts of all prefixes of a text are
stored beside it, so that "how many tokens has the first part?" and "how much
fits into a budget?" need no tokenizer.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arcflow.llm.byte_bpe import byte_symbols
from arcflow.llm.pieces import Remembered, SpecialSplitter, cut_before_spaces, library_tokenizer, read_tokenizer

NEVER = 1 << 60
MAX_PAIRS = 200_000
#: Prefixes of words that a worker remembers, about 150 MB, and their longest.
MAX_PREFIXES, REMEMBERED_LETTERS = 600_000, 24


class PrefixCounter:
    """Counts the tokens of every prefix, for BPE vocabularies (``tokenizers``
    files) that mark word ends with a suffix or not at all."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.vocab = model["vocab"]
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        #: Tokens that end a word, by their text without the mark of an end.
        self.whole = {t.removesuffix(self.end): t for t in self.vocab if t.endswith(self.end)}
        self.symbol_of = {b: c for c, b in byte_symbols().items()}
        self.rank = {(a, b): r for r, (a, b) in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.kept_apart: dict[tuple[str, str], bool] = {}
        #: For each prefix of a word: its last token inside a longer word, and its
        #: token counts there and as a whole word.
        self.ends: dict[str, tuple[str, int, int]] = {}
        tokenizer = library_tokenizer(tokenizer_json)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = SpecialSplitter(tokenizer_json)
        self.steps_of = Remembered(self._piece_steps, self._word_steps)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one edge of ``token`` while it is merged,
        first to last, each with the rank of the merge that takes it up."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the joined symbols of two tokens gives these two."""
        if (known := self.kept_apart.get((left, right))) is not None:
            return known
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            # Among equal ranks the leftmost pair merges first.
            if (rank := self.rank.get((x, y), NEVER)) < x_until and rank <= y_until:
                answer = False
                break
            if x_until == y_until == NEVER:
                answer = True
                break
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        if len(self.kept_apart) >= MAX_PAIRS:
            self.kept_apart.clear()
        self.kept_apart[left, right] = answer
        return answer

    def word_counts(self, word: str) -> list[int]:
        """Token counts of word[:1], word[:2], ... each taken as a whole word;
        ``word`` in the vocabulary's own symbols."""
        whole, inside, known, apart, ends = self.whole, self.vocab, self.kept_apart, self.apart, self.ends
        if len(ends) > MAX_PREFIXES:
            ends.clear()
        last, count, counts = [""], [0], []
        for j in range(1, len(word) + 1):
            # Many words begin alike, and what ends a prefix depends on nothing after it.
            prefix = word[:j] if j <= REMEMBERED_LETTERS else ""
            if (found := ends.get(prefix)) is None:
                inner = closed = 0
                for i in range(j - 1, max(0, j - self.longest) - 1, -1):
                    token = word[i:j]
                    if not inner and token in inside:
                        pair = last[i], token
                        if not i or (known[pair] if pair in known else apart(*pair)):
                            final = token
                            inner = count[i] + 1
                    if not closed and (ending := whole.get(token)):
                        pair = last[i], ending
                        if not i or (known[pair] if pair in known else apart(*pair)):
                            closed = count[i] + 1
                    if closed and inner:
                        break
                found = final, inner, closed
                if prefix:
                    ends[prefix] = found
            last.append(found[0])
            count.append(found[1])
            counts.append(found[2])
        return counts

    def _word_steps(self, word: str) -> bytes:
        """Steps of a word of Latin letters, with or without a space."""
        letters = word.lstrip(" ").lower()
        symbols = letters if letters.isascii() else "".join(map(self.symbol_of.__getitem__, letters.encode()))
        counts = [0] * (len(word) - len(letters)) + self._at_characters(letters, symbols)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _piece_steps(self, piece: str) -> bytes:
        text = self.normalize(piece)
        words = self.pre_tokenize(text)
        if len(words) > 1:
            # White space has no token, and so changes no count.
            out, at = [], 0
            for _, (start, stop) in words:
                out += [bytes(2 * (start - at)), self.steps_of[text[start:stop]]]
                at = stop
            return b"".join([*out, bytes(2 * (len(text) - at))])
        counts = [0] * len(text)
        for word, (start, stop) in words:
            if text[start] == "'" and 1 < stop - start < 4:
                # A contraction that is cut short is no contraction.
                own = [self._count(text[start:k]) for k in range(start + 1, stop + 1)]
            else:
                own = self._at_characters(text[start:stop], word)
            counts[start:] = own + own[-1:] * (len(text) - stop)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _at_characters(self, text: str, word: str) -> list[int]:
        """Counts after each character of ``text``, whose bytes are the symbols
        of ``word``."""
        counts = self.word_counts(word)
        if len(word) == len(text):
            return counts
        return [counts[n - 1] for n in accumulate(len(c.encode()) for c in text)]

    def _count(self, text: str) -> int:
        return sum(self.word_counts(word)[-1] for word, _ in self.pre_tokenize(text))

    def steps(self, text: str) -> bytes:
        """For each character of the normalized text, by how many tokens it
        changes the count, as little-endian 16-bit integers: the first n add up
        to the count of the prefix of n characters."""
        out = []
        for k, part in enumerate(self.special.split(text)):
            if k % 2:
                cut_short = b"".join(map(self.steps_of.__getitem__, cut_before_spaces(part[:-1])))
                whole = 1 - int(np.frombuffer(cut_short, "<i2").sum())
                out += [cut_short, whole.to_bytes(2, "little", signed=True)]
            elif part:
                out += map(self.steps_of.__getitem__, cut_before_spaces(part))
        return b"".join(out)


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def prefix_token_steps(docs: DataFrame, tokenizer_path: str, text: str = "text", steps: str = "token_steps") -> DataFrame:
    """``docs`` with a binary column ``steps`` that holds the exact token count
    of every prefix of ``text``: a 16-bit integer per character, the change of
    the count that this character brings.

    Characters are those of the text as the tokenizer normalizes it (for texts
    in composed form, their own). White space counts as part of the text and
    has no token. Special strings inside a text are one token, as in the
    library. A null or empty text has empty steps. Other columns stay as they
    are; a column named like ``steps`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf("binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(sent.value)
        for texts in batches:
            yield pd.Series([counts.steps(t or "") for t in texts], dtype=object)

    return docs.withColumn(steps, count(F.col(text)))


@F.pandas_udf(LongType())
def tokens_in_prefix(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of the first ``n_chars`` characters; all of them if null."""
    return pd.Series(
        [
            int(np.frombuffer(s or b"", "<i2")[: None if pd.isna(n) else max(0, int(n))].sum(dtype=np.int64))
            for s, n in zip(steps, n_chars, strict=True)
        ],
        dtype="int64",
    )


@F.pandas_udf(LongType())
def chars_in_budget(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """The longest prefix, in characters, of at most ``budget`` tokens."""

    def longest(found: bytes | None, most: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(found or b"", "<i2"), dtype=np.int64) <= most)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([longest(s, int(b)) for s, b in zip(steps, budget, strict=True)], dtype="int64")


def total_tokens(steps: str = "token_steps") -> Column:
    """Tokens of the whole text."""
    return tokens_in_prefix(F.col(steps), F.lit(None).cast("long"))


def token_budget_report(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes of its text in UTF-8, n_tokens and
    over_limit, whether it has more than ``limit`` tokens. A null text counts
    as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf(LongType())
    def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The last prefix is the text; its count leaves the worker without the others.
        counts = counter(sent.value)
        for texts in batches:
            yield pd.Series([int(np.frombuffer(counts.steps(t or ""), "<i2").sum(dtype=np.int64)) for t in texts], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
