"""Statistics of whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "log_words",  # log of 1 + words
    "word_bytes",  # mean bytes of a word
    "upper_share",  # ASCII capitals among ASCII letters
    "digit_share",  # digits among bytes
    "mark_share",  # ASCII marks among bytes
    "symbol_share",  # of # * $ % & | ! < > among bytes
    "lone_mark_share",  # words that are a single ASCII mark
    "distinct_share",  # distinct words, against the usual growth of a vocabulary
    "same_next_share",  # words equal to the word before
    "repeated_line_share",  # lines equal to an earlier line
    "log_words_per_line",
]


def _bytes_where(test) -> np.ndarray:
    return np.array([b < 128 and test(chr(b)) for b in range(256)], np.float64)


UPPER, LOWER, DIGIT = (_bytes_where(f) for f in (str.isupper, str.islower, str.isdigit))
MARK = _bytes_where(lambda c: c.isprintable() and not c.isalnum() and c != " ")
SYMBOL = _bytes_where(lambda c: c in "#*$%&|!<>")
MARK_WORDS = bytes(b for b in range(128) if MARK[b])


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; zeros for an empty one."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    of_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = len(words), len(raw)
    upper, lower = of_byte @ UPPER, of_byte @ LOWER
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        float(upper / max(1.0, upper + lower)),
        float(of_byte @ DIGIT / size),
        float(of_byte @ MARK / size),
        float(of_byte @ SYMBOL / size),
        sum(len(w) == 1 and w in MARK_WORDS for w in words) / n,
        len(set(words)) / n**0.75,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
    ]


def with_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``STATISTICS``; those of a null
    text are those of an empty one."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t or "") for t in texts], columns=STATISTICS, dtype="float64")

    return docs.withColumn(into, measure(F.col(text)))
