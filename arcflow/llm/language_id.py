"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier over character n-grams
predicts each bit; a text gets the language whose codeword costs least, where a
bit weighs by how well its classifier tells that language's texts. With enough
distance between the codewords a few wrong bits do no harm, and a text that
lies as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.samples import SAMPLE_ROWS, bounded_sample_of_each, fold

BUCKETS = 8192
UNDETERMINED = "und"
#: A best language of a lower probability is flagged as ambiguous.
CLEAR = 0.6
LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters in lower case and bytes of other characters; the rest is 32.
BYTE_CLASS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed byte trigrams occurs in a text."""
    b = BYTE_CLASS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    grams = (b[:-2] * 31 + b[1:-1]) * 31 + b[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """A row of bits (-1, 1) for each of ``n`` classes. Up to seven classes get
    every way to part them in two; more get random codes, dense enough to keep
    the rows far apart."""
    if n <= 7:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    return np.random.default_rng(0).choice([-1, 1], (n, int(np.ceil(15 * np.log2(n)))))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # bucket x bit: log-odds of the bit for one n-gram
    trust: np.ndarray  # language x bit: weight of a bit in decoding
    usual: np.ndarray  # bucket x language: log of how much likelier than by chance
    floors: np.ndarray  # the least fit of each language's texts

    def fits(self, counts: np.ndarray) -> np.ndarray:
        """Whether each text's n-grams are like those of any language."""
        fit = counts @ self.usual / np.maximum(1, counts.sum(axis=1, keepdims=True))
        return (fit >= self.floors).any(axis=1)

    def margins(self, counts: np.ndarray) -> np.ndarray:
        """Log-odds of each bit; a single n-gram says little, a page all."""
        return np.clip(counts @ self.weights, -30, 30)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Per text and language, from the weighted losses of its codeword."""
        wrong = -self.margins(counts)[:, None, :] * self.codes[None, :, :]
        loss = (np.logaddexp(0, wrong) * self.trust[None, :, :]).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likely / likely.sum(axis=1, keepdims=True)


def log_lift(counts: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of how much likelier than by chance it is in texts
    with these counts."""
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=-1, keepdims=True) * BUCKETS)


def fit_floor(fits: np.ndarray) -> float:
    """A fit somewhat below that of all of a language's texts. Where nearly all
    fit better than chance, the others are taken for noise."""
    better = fits[fits > 0]
    least = float((better if len(better) >= 0.95 * len(fits) else fits).min())
    return least - abs(least) / 2


def language_counts(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """N-gram counts of each language in ``rows`` (lang, text). Tasks add up
    their own; the driver gets one row per language and bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    found = rows.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    sums = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in sums})
    counts = np.zeros((len(languages), BUCKETS))
    for r in sums:
        counts[languages.index(r["lang"]), r["bucket"]] = r["n"]
    return languages, counts


def fit_language_model(labelled: DataFrame, most: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang), or from about ``most`` of
    its rows where it has more, with rare languages whole. Rows without a text or
    a language are left out; if none are left, the model knows no language.
    """
    rows = bounded_sample_of_each(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", "doc_id", most)
    languages, counts = language_counts(rows)
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((BUCKETS, codes.shape[1])), np.ones(codes.shape), np.zeros((BUCKETS, 0)), np.zeros(0))
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for bit in range(codes.shape[1]):
        one, other = shares[codes[:, bit] > 0], shares[codes[:, bit] < 0]
        if len(one) and len(other):
            weights[:, bit] = np.log(one.mean(axis=0)) - np.log(other.mean(axis=0))
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape), log_lift(counts).T, np.zeros(len(languages)))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, seen = np.zeros(codes.shape), np.zeros(len(languages))
        fits: list[list[float]] = [[] for _ in languages]
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                k = languages.index(lang)
                own = ngram_counts(text)
                right[k] += model.margins(own[None, :])[0] * codes[k] > 0
                seen[k] += 1
                if LETTER.search(text):
                    # Against the language's other texts, as for a new one.
                    fits[k].append(float(own @ log_lift(counts[k] - own) / own.sum()))
        where = np.indices(codes.shape).reshape(2, -1)
        own = pd.Series([fits[k] if bit == 0 else [] for k, bit in where.T], dtype=object)
        yield pd.DataFrame({"k": where[0], "bit": where[1], "n": right.ravel(), "seen": seen[where[0]], "fits": own})

    judged = rows.select("lang", "text").mapInPandas(judge, "k int, bit int, n double, seen double, fits array<double>")
    sums = judged.groupBy("k", "bit").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"), F.flatten(F.collect_list("fits")).alias("fits"))
    for r in sums.collect():
        model.trust[r["k"], r["bit"]] = (r["n"] + 1) / (r["seen"] + 2)
        if r["fits"]:
            model.floors[r["k"]] = fit_floor(np.array(r["fits"]))
    model.trust /= model.trust.mean(axis=1, keepdims=True)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1), lang_ambiguous and lang_fits,
    which is false for texts unlike those of every learned language.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language. Other columns stay as they
    are; columns with these four names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fits boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for texts in batches:
            found = pd.DataFrame({"lang": UNDETERMINED, "score": np.zeros(len(texts)), "fits": False})
            told = [k for k, t in enumerate(texts) if t and LETTER.search(t)] if model.languages else []
            for at in range(0, len(told), 256):
                some = told[at : at + 256]
                counts = np.stack([ngram_counts(texts.iloc[k]) for k in some]).astype(np.float64)
                likely = model.probabilities(counts)
                found.loc[some, "lang"] = np.array(model.languages, object)[likely.argmax(axis=1)]
                found.loc[some, "score"] = likely.max(axis=1)
                found.loc[some, "fits"] = model.fits(counts)
            yield found

    known = docs.drop("lang_pred", "lang_score", "lang_ambiguous", "lang_fits").withColumn("_language", predict(F.col(text)))
    return known.withColumns(
        {
            "lang_pred": F.col("_language.lang"),
            "lang_score": F.col("_language.score"),
            "lang_ambiguous": (F.col("_language.lang") != UNDETERMINED) & (F.col("_language.score") < CLEAR),
            "lang_fits": F.col("_language.fits"),
        }
    ).drop("_language")


def predict_held_out_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Learns languages from all folds of ``docs`` but one and predicts those of
    all rows: doc_id, held_out, lang_pred, score, ambiguous."""
    model = fit_language_model(docs.where(fold("doc_id", folds) != held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )
