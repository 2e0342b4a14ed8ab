"""Repairs of conversations against a plain search. All turns are made up."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from arcflow.llm.conversation_repair import (
    conversation_edits,
    conversation_repair_report,
    repair_tables,
    repaired_turns,
)

SPACES = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Least (cost, audit, roles) by trying every edit, place by place. ``turns`` are
    (initial, must go, cut short); the places are what the roles so far read."""

    def ways(best):
        # Two insertions reach every place that any number of them reaches.
        for _ in range(3):
            for place, (cost, audit, roles) in list(best.items()):
                if place != "end":
                    to = "a" if place == "u" else "u"
                    new = (cost + 2, audit + "I", (*roles, to))
                    best[to] = min(best.get(to, new), new)
        return best

    best = ways({"": (0, "", ())})
    for initial, must_go, short in turns:
        after = {}
        for place, (cost, audit, roles) in best.items():
            to = "a" if place == "u" else "u"
            options = [(place, 3, "D", ())]
            if not must_go:
                options.append((to, 2 + short, "R", (to,)))
                if initial == to or (initial == "s" and place == ""):
                    options.append((initial, short, "K", (initial,)))
            for end, more, letter, role in options:
                new = (cost + more, audit + letter, roles + role)
                after[end] = min(after.get(end, new), new)
        best = ways(after)
    return min(best[p] for p in ("", "a") if p in best)


def test_tables_find_the_first_of_the_cheapest_repairs():
    kinds = [(i, False, s) for s in (False, True) for i in "suao"] + [("o", True, False)]
    rng = random.Random(5)
    some = [t for n in range(4) for t in itertools.product(range(9), repeat=n)]
    some += [[rng.choice([0, 1, 2, 1, 2, *range(9)]) for _ in range(rng.randint(4, 30))] for _ in range(1500)]
    for turns in some:
        digits = "".join(str(k + 1) for k in turns).encode()
        assert repair_tables().repair(digits) == cheapest([kinds[k] for k in turns])[:2], turns


def expected(rows):
    """The report of one conversation, from its (turn, role, text) in order."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "", r[2] or ""))
    turns, seen, counts = [], set(), dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in rows:
        role, text = role or "", text or ""
        said = text.rstrip(SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        turns.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, roles = cheapest(turns)
    lines, left, names = [], iter(rows), {"s": "system", "u": "user", "a": "assistant"}
    roles = iter(roles)
    for letter in audit:
        row = next(left) if letter != "I" else (None, "", "")
        if letter != "D":
            role = names[next(roles)]
            lines.append(f"{row[1] if letter == 'K' else role}:{row[2] or ''}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, audit, digest


def test_reports_equal_a_plain_search(spark):
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why?\n", "And", "", " \t", None, "ß…", "Oui. \x0b"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), "x") for c in range(150) for _ in range(rng.randint(1, 9))]
    rows += [(None, 1, "user", "Yes.", "x"), (None, 2, "assistant", "No", "x"), (1 << 60, 2, "assistant", "No" * 50_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    more = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair_report(turns, more).collect()}
    by_id = {999: []}
    for c, *row, _ in rows:
        by_id.setdefault(c, []).append(row)
    assert found == {c: expected(own) for c, own in by_id.items()}


def test_a_long_conversation_is_edited_as_a_stream(spark):
    n = 50_001
    turns = spark.range(n).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"),
        F.concat(F.col("id"), F.lit(".")).alias("text"),
    )
    edits = conversation_edits(turns)
    assert (edits.first()["cost"], edits.first()["audit"]) == (2, "K" * n + "I")
    last = repaired_turns(turns, edits).orderBy(F.desc("place")).first()
    assert (last["place"], last["role"]) == (n, "assistant")


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    empty = str(tmp_path / "turns")
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(empty)
    turns = spark.read.parquet(empty)
    assert conversation_repair_report(turns, turns).collect() == []
