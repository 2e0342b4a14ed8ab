"""Archives read back as written, and the pipeline on a small corpus. All pages
and documents are made up for the test."""

import base64
import hashlib
import random

import pytest

from arcflow.llm import warc

PAGES = [
    (1, "http://www.example.com/a?x=1", "<p>one</p>", "x"),
    (2, "http://example.com/b", "<p>one</p>", "x"),
    (3, "https://example.org:8080/ü ä", "é\r\n\r\nWARC/1.1\r\n", "x"),
    (4, None, None, "x"),
    (5, "no url", "", "x"),
    (6, "http://[broken", "z" * 100_000, "x"),
]


def test_url_keys():
    assert warc.url_key("http://www.example.com/a?x=1") == "com,example,www)/a?x=1"
    assert warc.url_key("http://[broken") == "http://[broken"


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, length string")
    folder = str(tmp_path / "archive")
    found = {r["page_id"]: r for r in warc.archive_pages(pages, folder, "2031-01-01T00:00:00Z").collect()}
    holder = {}
    for page_id, _, html, _ in PAGES:
        holder[html or ""] = page_id
    for page_id, _, html, _ in PAGES:
        payload, target = (html or "").encode(), holder[html or ""]
        r = found[page_id]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page_id == target else ("revisit", target))
    urls = spark.createDataFrame([(PAGES[0][1],), (PAGES[2][1],), ("http://example.com/none",)], "url string")
    hits = {r["url"]: r for r in warc.find_captures(spark, folder, urls).collect()}
    assert {u: r["page_id"] for u, r in hits.items()} == {PAGES[0][1]: 1, PAGES[2][1]: 3}
    assert bytes(hits[PAGES[2][1]]["payload"]).decode() == PAGES[2][2]


def test_archive_of_nothing(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages, str(tmp_path / "archive"), "2031-01-01T00:00:00Z").count() == 0


def test_pipeline_keeps_prose_once(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choice("aeioudnrst") for _ in range(5)) for _ in range(120)) for _ in range(60)]
    rows = [(i, t, "xa", "s", len(t)) for i, t in enumerate(prose)]
    rows += [(100 + i, " ".join(w + "$$$" for w in t.split()), "xa", "s", 1) for i, t in enumerate(prose[:30])]
    rows += [(200, prose[4], "xa", "s", 1), (201, "123 456", None, "s", 7), (202, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(60))


def test_stages_without_labels_keep_texts_with_letters(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(1, "some plain words", None), (2, "été", None), (3, "123 !!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}
    for name, labels in {"null": [(1, None)], "other": [(77, 1), (78, 0)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        kept = pipeline.keep_good_quality(spark, docs, str(tmp_path / name))
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2}
