"""Repairing the turn structure of conversations at the least cost.

A conversation may open with a system turn and then alternates between user and
assistant. Turns that break this are kept, given another role or deleted, and
empty turns are inserted, so that the edits cost as little as possible. For each
place in a conversation and each role that may come next there is a least cost
of repairing the rest; without its minimum, this cost vector takes few values.

So the costs come from tables (the method of the Four Russians): for every block
of a fixed number of turns and every cost vector after it, a table holds the
vector before it. A conversation is read from its end, one look-up a block, and
then written from its start. There each block is expanded into its turns again,
which tells equally cheap repairs apart and finds the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import checkpoint_dir

RELABEL, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
SPACES = " \t\n\x0b\x0c\r"
#: What stands before a turn: nothing, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new turn takes in each of these places.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]
#: A turn as a digit: 0 no turn, 1 to 3 its role, 4 another role; 4 more if it is cut
#: short; 9 if it must go.
MUST_GO = 9
BLOCK = 4


def _after(digit: int, place: int) -> int | None:
    """The place after a turn that is kept as it is; None if it cannot stand here."""
    role = (digit - 1) % 4 + 1
    fits = role == NEXT[place] or (role == SYSTEM and place == START)
    return role if fits and digit != MUST_GO else None


def _choices(digit: int, place: int, after: tuple[int, ...], before: list[int]) -> Iterator[tuple[int, str, int, bool]]:
    """Ways on from ``place`` at a turn: cost of the whole rest, letter of the edit, next
    place and whether the turn is done. ``after`` and ``before`` are the costs of
    the rest behind the turn and from it on."""
    short = CUT_SHORT * (4 < digit < MUST_GO)
    yield DELETE + after[place], "D", place, True
    yield INSERT + before[NEXT[place]], "I", NEXT[place], False
    if (kept := _after(digit, place)) is not None:
        yield short + after[kept], "K", kept, True
    if digit != MUST_GO:
        yield RELABEL + short + after[NEXT[place]], "R", NEXT[place], True


class RepairTables:
    """Cost vectors by number, and the steps between them over blocks of turns."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        # After the last turn only an open exchange costs anything.
        self.vectors = [(0, 2 * INSERT, INSERT, 0)]
        number = {self.vectors[0]: 0}
        steps, costs = [], []
        for after in self.vectors:  # grows while it is read
            row = []
            for digit in range(10):
                before = list(after)
                if digit:
                    before = [1 << 30] * 4
                    for _ in range(4):  # insertions lead from place to place
                        before = [min(c[0] for c in _choices(digit, p, after, before)) for p in range(4)]
                least = min(before)
                vector = tuple(c - least for c in before)
                if vector not in number:
                    number[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((number[vector], least))
            steps.append([v for v, _ in row])
            costs.append([c for _, c in row])
        self.step, cost = np.array(steps), np.array(costs)
        # The table of a longer block is a shorter one's with a turn before it.
        self.before, self.cost = self.step, cost
        for _ in range(block - 1):
            self.before, self.cost = (
                self.step[self.before].transpose(0, 2, 1).reshape(len(steps), -1),
                (self.cost[:, :, None] + cost[self.before]).transpose(0, 2, 1).reshape(len(steps), -1),
            )
        self.written: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _write(self, code: int, after: int, place: int) -> tuple[str, int]:
        """The edits of one block from ``place`` on, and the place behind it."""
        if (known := self.written.get((code, after, place))) is not None:
            return known
        digits, vectors = [int(d) for d in f"{code:0{self.block}}"], [after]
        for digit in reversed(digits):
            vectors.append(int(self.step[vectors[-1], digit]))
        letters, to = "", place
        for digit, behind in zip(digits, vectors[-2::-1], strict=True):
            done = not digit
            rest = self.vectors[behind]
            before = [1 << 30] * 4
            for _ in range(4 * (not done)):
                before = [min(c[0] for c in _choices(digit, p, rest, before)) for p in range(4)]
            while not done:
                # In the alphabet's order, so that the first of the cheapest wins.
                letter, to, done = next(c[1:] for c in _choices(digit, to, rest, before) if c[0] == before[to])
                letters += letter
        self.written[code, after, place] = letters, to
        return letters, to

    def repair(self, digits: bytes) -> tuple[int, str]:
        """Cost and edits of a conversation given as ASCII digits."""
        digits += b"0" * (-len(digits) % self.block)
        codes = [int(digits[at : at + self.block]) for at in range(0, len(digits), self.block)]
        cost, behind = 0, [0]
        for code in reversed(codes):
            cost += int(self.cost[behind[-1], code])
            behind.append(int(self.before[behind[-1], code]))
        cost += self.vectors[behind[-1]][START]
        letters, place = [], START
        for code, after in zip(codes, behind[-2::-1], strict=True):
            some, place = self._write(code, after, place)
            letters.append(some)
        return cost, "".join(letters) + "I" * (self.vectors[0][place] // INSERT)


@lru_cache(maxsize=1)
def repair_tables() -> RepairTables:
    return RepairTables()


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal neighbours."""
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return zip(edges[:-1], edges[1:], strict=True) if len(keys) else iter(())


#: Ties of ``turn`` are ordered by what the turns say; equal rows are alike anyway.
ORDER = ["turn", "role", "text"]


def _turns(turns: DataFrame) -> DataFrame:
    """The needed columns; conversations are told apart by their id as text, so
    that nulls do no harm to whole numbers in pandas."""
    return turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _faults(turns: DataFrame) -> DataFrame:
    """The turns in order, each as a digit and with what is wrong with it."""
    order = Window.partitionBy("key").orderBy(*ORDER)
    said = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", "blank").when(F.col("again"), "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    digit = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(4)
        + F.when(F.col("fault").isNull(), 0).otherwise(4)
    )
    return (
        turns.repartition("key")
        .withColumn("again", again)
        .withColumn("fault", fault)
        .select(
            "key",
            *ORDER,
            digit.cast("int").alias("digit"),
            F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).alias("gaps"),
            *(F.coalesce(F.col("fault") == f, F.lit(False)).cast("long").alias(f) for f in ("blank", "duplicate", "truncated")),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("long").alias("illegal"),
        )
        .sortWithinPartitions("key", *ORDER)
        .drop(*ORDER)
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its ``key``, how many
    turns are missing between its numbers (gaps), are blank, repeat an earlier one
    (duplicate), lack an end mark (truncated) or follow a role that they must not
    follow (illegal), and the cheapest repair: ``cost`` and ``audit``.

    ``audit`` has a letter for each edit, in order: K keeps a turn, R gives it the
    role that fits, D deletes it, I inserts an empty one. A worker reads its
    conversations turn by turn and holds one byte for each turn of the current one.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, key, digits, counts = repair_tables(), None, bytearray(), np.zeros(len(COUNTS), np.int64)
        columns = ["key", *COUNTS, "cost", "audit"]
        for batch in batches:
            rows, keys = [], batch["key"].to_numpy()
            symbols, numbers = (batch["digit"].to_numpy() + 48).astype(np.uint8), batch[COUNTS].to_numpy()
            for start, end in _runs(keys):
                if keys[start] != key:
                    if key is not None:
                        rows.append((key, *counts.tolist(), *tables.repair(bytes(digits))))
                    key, digits, counts = keys[start], bytearray(), np.zeros(len(COUNTS), np.int64)
                digits += symbols[start:end].tobytes()
                counts += numbers[start:end].sum(axis=0)
            yield pd.DataFrame(rows, columns=columns)
        if key is not None:
            yield pd.DataFrame([(key, *counts.tolist(), *tables.repair(bytes(digits)))], columns=columns)

    schema = ", ".join(f"{c} long" for c in [*COUNTS, "cost"])
    return _faults(_turns(turns)).mapInPandas(repair, f"key string, {schema}, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after their ``edits``: key, place (from 0), role and text. The rows of a
    conversation follow each other in order within one partition.

    Each conversation's edits are sorted before its turns, so a worker reads both
    as a stream and holds no conversation but its string of edits.
    """

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, place, last = "", 0, 0, START
        for batch in batches:
            rows = []

            def insert(key: str) -> None:
                nonlocal at, place, last
                while audit[at : at + 1] == "I":
                    last = NEXT[last]
                    rows.append((key, place, ROLES[last], ""))
                    at, place = at + 1, place + 1

            for key, role, text, own in zip(batch["key"], batch["role"], batch["text"], batch["audit"], strict=True):
                if own is not None:
                    audit, at, place, last = own, 0, 0, START
                else:
                    if audit[at] != "D":
                        kept = audit[at] == "K"
                        last = SYSTEM if kept and role[0] == "s" else NEXT[last]
                        rows.append((key, place, role if kept else ROLES[last], text))
                        place += 1
                    at += 1
                insert(key)
            yield pd.DataFrame(rows, columns=["key", "place", "role", "text"])

    heads = edits.select("key", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = heads.union(_turns(turns).withColumn("audit", F.lit(None).cast("string")))
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER)
    return ordered.mapInPandas(edit, "key string, place long, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from rows in order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, found = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for own, role, text in zip(batch["key"], batch["role"], batch["text"], strict=True):
                if own == key:
                    found.update(b"\n")
                else:
                    if key is not None:
                        rows.append((key, found.hexdigest()))
                    key, found = own, hashlib.sha256()
                found.update(f"{role}:{text}".encode())
            yield pd.DataFrame(rows, columns=["key", "repaired_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, found.hexdigest())], columns=["key", "repaired_sha256"])

    return repaired.mapInPandas(digest, "key string, repaired_sha256 string")


def conversation_repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct conv_id of ``conversations``: the counts of ``conversation_edits``, cost
    and audit of its repair, and the digest of the repaired lines ``role:text``.

    A conversation without any turn has zeros, an empty audit and the digest of an
    empty text. A null role or text counts as empty, turns without a number
    come first, and rows without a conv_id are one conversation. Other columns are not read.
    """
    checkpoint_dir(turns.sparkSession)
    edits = conversation_edits(turns).checkpoint()
    digests = _digests(repaired_turns(turns, edits))
    ids = conversations.select("conv_id").distinct()
    keyed = ids.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))
    return keyed.join(edits, "key", "left").join(digests, "key", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in [*COUNTS, "cost"]),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
