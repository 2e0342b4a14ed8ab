"""Token ids, counts and packing against the tokenizers library. All texts are
made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from arcflow.llm import byte_bpe, packing, token_prefixes
from arcflow.llm.pieces import read_tokenizer

TEXTS = [
    "", " ", "a", "   a b  ", "a\n\n b\t\t c \n", "it's 'r we're don't!'re x'll ''ll", "İstanbul ΑΣ ΣΑΣ.", "éa café",
    "<|endoftext|>hi  <|endoftext|> x <|startoftext|>", "日本語 中文 한국어", "aaaaaaa" * 50, "😀 ok   b", "a\x00b c",
    "x  \n", "a\r\nb\r\n\r\nc", "THE!! word,%%% of.\nNext | cell", "x" * 5000, "word " * 3000,
]


def texts(n: int) -> list[str]:
    rng = random.Random(3)
    return TEXTS + ["".join(rng.choice(" \n\tabe'rlst<|>éİ́日1!😀.") for _ in range(rng.randint(1, 30))) for _ in range(n)]


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_ids_and_round_trip_equal_the_library():
    path, library = tokenizer("byte_bpe_50k.json")
    bpe = byte_bpe.ByteBpe(read_tokenizer(path))
    for text in texts(2000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == ids
        assert bpe.decode(bpe.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_merging_takes_the_leftmost_lowest_rank():
    merges = {(0, 0): (0, 1), (1, 0): (1, 2), (1, 1): (2, 3)}
    assert byte_bpe.merge_word([0] * 5, merges) == [1, 2]
    assert byte_bpe.merge_word([0], merges) == [0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_whole_text_counts_equal_the_library(name):
    path, library = tokenizer(name)
    counts = token_prefixes.PrefixCounter(read_tokenizer(path))
    if name == "byte_bpe_50k.json":
        some = ["word", "unbelievable", "aaaaaaa"]
        assert [counts.word_counts(t)[-1] for t in some] == [len(library.encode(t).ids) for t in some]
        return
    for text in texts(2000):
        steps = np.frombuffer(counts.steps(text), "<i2")
        assert steps.sum() == len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_count_is_exact():
    path, library = tokenizer("word_bpe_49k.json")
    counts = token_prefixes.PrefixCounter(read_tokenizer(path))
    for text in ["Unbelievable stories, don't they're 1234 !!", "café naïve übergröße", "a\n b  ccc", "hi <|endoftext|> x"]:
        found = np.cumsum(np.frombuffer(counts.steps(text), "<i2")).tolist()
        assert found == [len(library.encode(text[: n + 1], add_special_tokens=False).ids) for n in range(len(text))]


def test_budget_questions_and_odd_rows(spark):
    path, library = tokenizer("word_bpe_49k.json")
    rows = [(1, "one two three four", "x"), (1, "one two three four", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_steps string")
    found = token_prefixes.prefix_token_steps(docs, path).selectExpr("doc_id", "token_steps")
    lit = token_prefixes.F.lit
    answers = found.select(
        token_prefixes.chars_in_budget("token_steps", lit(2)), token_prefixes.tokens_in_prefix("token_steps", lit(7))
    ).collect()
    assert [tuple(r) for r in answers] == [(8, 2), (8, 2), (0, 0), (0, 0)]
    report = token_prefixes.token_budget_report(docs, path, limit=3).collect()
    assert [tuple(r) for r in report] == [(1, 18, 4, True), (1, 18, 4, True), (None, 0, 0, False), (3, 0, 0, False)]


def test_digests_of_an_empty_table(spark):
    path, _ = tokenizer("byte_bpe_50k.json")
    assert byte_bpe.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_packing_is_gapless_complete_and_near_its_bound(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.randint(0, 90)), "x") for i in range(300)] + [(300, None, "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    packed = packing.packed_sequences(docs, path, capacity=64).collect()
    of_sequence: dict[int, list] = {}
    for r in packed:
        of_sequence.setdefault(r["sequence_id"], []).append(r)
    for found in of_sequence.values():
        at = 0
        for r in sorted(found, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    whole = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows if i != 5}
    for r in packed:
        if r["doc_id"] in whole:
            ids = np.array(whole[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
            assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
    assert len(of_sequence) <= packing.least_bins(np.array([r["length"] for r in packed]), 64) * 1.03 + 1


def test_parts_exchange_documents(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "1 + id * 7919 % 99 AS length")
    packed = packing.pack_pieces(pieces, capacity=100, per_partition=200)
    lengths = np.array([r["length"] for r in packed.select("length").collect()])
    assert len(lengths) == 3000
    at_once = len(packing.best_fit(lengths, 100)[2])
    assert packed.select("sequence_id").distinct().count() <= at_once * 1.005 + 1
    assert packing.pack_pieces(pieces.where("false")).count() == 0


def test_bounds_hold_on_known_cases():
    assert packing.least_bins(np.array([51, 51, 51]), 100) == 3
    assert packing.least_bins(np.array([34] * 6), 100) == 3
    assert packing.least_bins(np.array([50, 50]), 100) == 1
