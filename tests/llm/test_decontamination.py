"""Benchmark passages in documents against a plain search. All texts are made up."""

import hashlib
import random
import re

from arcflow.llm.decontamination import contamination_report, find_benchmark_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(item)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def made_up_tables(spark, rng):
    word = lambda: rng.choice(["the", "of", "ß", "日本", "x1", "7"]) if rng.random() < 0.6 else "".join(rng.choice("abcé") for _ in range(4))
    run = lambda n: " ".join(word() for _ in range(n))
    items = [(k % 9, run(rng.choice([10, 12, 25, 40]))) for k in range(12)]
    items += [(20, "Of, the"), (21, "zebra"), (22, "of of of of of"), (23, None), (24, "?!"), (None, run(14)), (100, items[0][1])]
    docs = [(0, None), (1, ""), (2, " \n."), (3, "ZEBRA!"), (4, "of the of the of"), ((1 << 60) + 1, run(9)), (None, run(50))]
    for k in range(60):
        parts = [run(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            own = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, max(0, len(own) - 10))
            parts += [rng.choice([", ", "\n", " - "]).join(own[start : start + rng.randint(8, 20)]).upper(), run(rng.randint(0, 9))]
        docs.append((k + 10, " ".join(parts)))
    docs += [docs[20], docs[20], (500, items[0][1] + " " + run(200_000))]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_passages_equal_a_plain_search_in_one_pass_and_in_several(spark):
    docs, items, table, benchmark = made_up_tables(spark, random.Random(3))
    want = {d: expected(t, items) for d, t in docs}
    for per_pass in (1000, 40):
        rows = find_benchmark_passages(table, benchmark, per_pass).collect()
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(d) for d, _ in docs)
        for r in rows:
            hit = {k for s in r["spans"] for k in range(s["start"], s["end"])}
            assert (r["n_words"], hit, r["item_ids"]) == want[r["doc_id"]], r["doc_id"]


def test_report_counts_words_once(spark):
    docs, items, table, benchmark = made_up_tables(spark, random.Random(4))
    for r in contamination_report(table.withColumnRenamed("text", "TEXT"), benchmark).collect():
        n, hit, found = expected(dict(docs)[r["doc_id"]], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (n, len(hit), len(found), digest, bool(hit))


def test_empty_tables(spark, tmp_path):
    docs, _, table, benchmark = made_up_tables(spark, random.Random(5))
    for name, t in (("docs", table), ("items", benchmark)):
        t.limit(0).write.parquet(str(tmp_path / name))
    no_docs, no_items = (spark.read.parquet(str(tmp_path / n)) for n in ("docs", "items"))
    assert contamination_report(no_docs, benchmark).collect() == []
    clean = contamination_report(table, no_items).collect()
    assert len(clean) == len(docs) and not any(r["contaminated"] for r in clean)
