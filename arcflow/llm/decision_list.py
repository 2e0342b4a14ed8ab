"""Quality rules learned as a decision list, on DataFrame functions alone.

Sequential covering learns one rule at a time: conditions are added while they
sharpen the rule on two thirds of the rows, and dropped again from its end
where the remaining third speaks against them. The rows that a rule covers are
put aside before the next one. The rules become one ordered ``CASE``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.llm.conditions import Condition, Rule, cut_points, rule_column, rule_holds
from arcflow.llm.samples import SAMPLE_ROWS, bounded_sample

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Shares that the rules are learned over.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "log_words": "ln(1 + n_words)",
}


def _removed(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _bytes_of(text: Column, chars: str) -> Column:
    """How often ASCII ``chars`` occur."""
    return (F.octet_length(text) - F.octet_length(_removed(text, chars))).cast("long")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with the counts that the rules rest on.

    Words are runs of characters other than ASCII white space. n_repeat_words
    counts words in three-word windows found twice or more in the text, the
    first one included; n_dup_lines lines with a word that equal an earlier
    line. A null text has zero everywhere. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a projection of its own, so that no array is made twice.
    cut = docs.withColumns(
        {
            "_words": F.filter(F.split(whole, SPACES), lambda w: w != ""),
            "_lines": lines,
            "n_symbols": _bytes_of(whole, SYMBOLS),
            "n_shouts": _bytes_of(whole, "!"),
        }
    ).drop(text)
    n = F.size("_words")
    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    word = lambda i: F.get("_words", i)
    hashed = cut.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))),
        }
    ).drop("_words", "_lines")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_placed", F.when(some, placed)).drop("_windows")
    hash_at = lambda k: F.get("_placed", k)["h"]
    again = F.transform(
        "_placed", lambda x, k: F.when((x["h"] == hash_at(k - 1)) | (x["h"] == hash_at(k + 1)), x["i"])
    )
    covered = F.aggregate(
        F.sort_array(F.array_compact(again)),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"].cast("long"),
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_placed")


def learn_rule(values: dict[str, np.ndarray], junk: np.ndarray, grow: np.ndarray) -> Rule:
    """One conjunction that tells junk, grown on the rows ``grow`` and pruned on
    the others; empty if none helps."""
    rule: Rule = ()
    held = grow.copy()
    while junk[held].any() and not junk[held].all() and len(rule) < 4:
        before, best, gained = np.log2(junk[held].mean()), None, 1e-9
        for name, found in values.items():
            cuts = cut_points(found[held])
            for above in (True, False):
                inside = (found[held][:, None] > cuts) == above
                hits = (inside & junk[held][:, None]).sum(axis=0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hits > 0, hits * (np.log2(hits / inside.sum(axis=0)) - before), 0)
                if len(cuts) and gain.max() > gained:
                    best, gained = Condition(name, above, float(cuts[gain.argmax()])), float(gain.max())
        if best is None:
            break
        rule, held = (*rule, best), held & best.holds(values)

    def worth(part: Rule) -> float:
        found = rule_holds(part, values) & ~grow
        return (2 * junk[found].sum() - found.sum()) / max(1, found.sum())

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_decision_list(values: dict[str, np.ndarray], junk: np.ndarray, most: int = 12) -> list[Rule]:
    """Ordered rules for junk. Learning ends when a new rule is right on less
    than nine tenths of the rows it would drop, so that prose stays."""
    left, rules = np.ones(len(junk), bool), []
    while junk[left].any() and len(rules) < most:
        some = {k: v[left] for k, v in values.items()}
        rule = learn_rule(some, junk[left], np.arange(left.sum()) % 3 > 0)
        found = rule_holds(rule, values) & left if rule else np.zeros(len(junk), bool)
        if not found.any() or junk[found].mean() < 0.9:
            break
        rules.append(rule)
        left &= ~found
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False where the first rule that holds names junk, else true."""
    decided = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        decided = decided.when(rule_column(rule), F.lit(False))
    return decided.otherwise(F.lit(True))


def with_features(counted: DataFrame) -> DataFrame:
    return counted.withColumns({name: F.expr(sql).cast("double") for name, sql in FEATURES.items()})


def fit_decision_list(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> list[Rule]:
    """Learns from the labelled documents, or from about ``most`` of them."""
    known = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", most)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = with_features(text_counts(rows)).select("quality", *FEATURES).orderBy(F.xxhash64("doc_id")).collect()
    values = {name: np.array([r[name] for r in found]) for name in FEATURES}
    return learn_decision_list(values, np.array([r["quality"] == 0 for r in found], bool))


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, base_failed for texts that are
    too short or mostly repetition, and kept, the verdict of ``rules`` on the
    others."""
    counted = with_features(text_counts(docs.select("doc_id", "text")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns the rules from ``labels`` and applies them to all ``docs``."""
    return apply_quality_rules(docs, fit_decision_list(docs, labels))
