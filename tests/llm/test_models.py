"""Learned operators: held-out accuracy, counts by brute force, odd rows. Texts
with marks, repetition or licence notices are made up for the test."""

import base64
import random
import re
from collections import Counter

from arcflow.llm import decision_list, language_id, licences, quality_classifier

WORDS = {
    "xa": "the and with from over under house river winter they".split(),
    "xb": "der und mit über straße haus fluss winter sie nicht".split(),
    "xc": "le et avec été depuis maison rivière hiver ils très".split(),
}


def corpus(n=240):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        lang = sorted(WORDS)[i % 3]
        words = [rng.choice(WORDS[lang]) + rng.choice(["", "s", "n"]) for _ in range(rng.randint(60, 150))]
        bad = i % 4 == 0
        if bad:
            words = [w + "%%%" for w in words] if i % 8 else words[:2] * 60
        rows.append((i, " ".join(words), lang))
        labels.append((i, int(not bad)))
    return rows, labels


ODD = [(1000, None, None), (1001, "", "xa"), (1002, "123 !!", None), (1003, "x" * 50_000, None)]


def test_languages_of_held_out_documents(spark):
    rows, _ = corpus()
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.predict_held_out_languages(docs).collect()}
    held = [(i, lang) for i, _, lang in rows if found[i]["held_out"]]
    assert held and sum(found[i]["lang_pred"] == lang for i, lang in held) >= 0.98 * len(held)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    empty = language_id.predict_held_out_languages(docs.where("false"))
    assert empty.count() == 0


def test_noise_fits_no_language(spark):
    rows, _ = corpus()
    rng = random.Random(4)
    # Noise made up for the test: random letters and encoded random bytes.
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(600)) for _ in range(5)]
    noise += [base64.b64encode(rng.randbytes(600)).decode() for _ in range(5)]
    docs = spark.createDataFrame(rows + [(2000 + i, t, None) for i, t in enumerate(noise)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id % 2 = 0"))
    fits = {r["doc_id"]: r["lang_fits"] for r in language_id.identify_languages(docs, model).collect()}
    assert all(fits[i] for i, _, _ in rows) and not any(fits[2000 + i] for i in range(len(noise)))


def test_rare_languages_are_learned_from_a_sample(spark):
    rows, _ = corpus(400)
    rows = [r for r in rows if r[2] != "xc" or r[0] < 6]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, most=20)
    assert model.languages == ["xa", "xb", "xc"]
    found = language_id.identify_languages(docs.where("lang = 'xc'"), model).collect()
    assert len(found) == 2 and all(r["lang_pred"] == "xc" for r in found)


def test_codewords_are_apart():
    for n in (2, 4, 7, 30):
        codes = language_id.codewords(n)
        apart = [(codes[a] != codes[b]).sum() for a in range(n) for b in range(a)]
        assert min(apart) >= min(2 ** (n - 2), 10)


def test_quality_of_held_out_documents(spark):
    rows, known = corpus()
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([*known, (5000, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_classifier.score_held_out_quality(docs, labels).collect()}
    held = [(i, q) for i, q in known if found[i]["held_out"]]
    assert held and sum(found[i]["predicted"] == q for i, q in held) >= 0.95 * len(held)
    assert len(found) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in found.values())
    assert quality_classifier.score_held_out_quality(docs.where("false"), labels.where("false")).count() == 0


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_and_decision_list(spark):
    rows, known = corpus()
    extra = [(2000, "a b c a b c\n\na b c\na b c\n \n", ""), (2001, "é é | <b>&\tx\x0by", ""), (2002, "a b a b a b a", "")]
    docs = spark.createDataFrame(rows + ODD + extra, "doc_id long, text string, n_words string")
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    judged = decision_list.judge_quality(docs, labels)
    assert not re.search("Python|Pandas|Arrow", judged._jdf.queryExecution().executedPlan().toString())
    found = {r["doc_id"]: r for r in judged.collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for i, text, _ in rows + ODD + extra:
        counts = expected_counts(text)
        assert tuple(found[i][c] for c in names) == counts, i
        assert found[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    sound = [(i, q) for i, q in known if not found[i]["base_failed"]]
    assert sum(found[i]["kept"] == (q == 1) for i, q in sound) >= 0.95 * len(sound)
    assert decision_list.judge_quality(docs.where("false"), labels.where("false")).count() == 0


def test_licence_notices_are_found_and_prose_is_left(spark):
    rows, _ = corpus(60)
    notice = "Licensed under the Apache License, Version 2.0."
    rows[3] = (3, f"{rows[3][1]}\n{notice}\nmore words", "xa")
    rows[5] = (5, f"{rows[5][1]} This work is licensed under the GNU General Public License, version 3. and more words", "xb")
    rows[7] = (7, "The licensed driver went under the bridge with the general public.", "xa")
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, family string")
    found = {(r["doc_id"], r["line"], r["family"]) for r in licences.scan_licences(docs).collect()}
    assert found == {(3, 1, "Apache"), (5, 0, "GPL")}


WRAPPED = {
    "GPL": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "BSD": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
}


def test_wrapped_licence_headers_are_found(spark):
    rows, _ = corpus(60)
    docs = [(i, text) for i, text, _ in rows]
    docs += [(100 + i, f"Some words.\n\n{text}\n\nmore words") for i, text in enumerate(WRAPPED.values())]
    docs += [(200, "words\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.\nwords")]
    # A blank line parts paragraphs, and the end of a text parts documents.
    docs += [(201, "Released under\n\nthe MIT License."), (202, "Permission is hereby granted, free of charge, to any")]
    docs += [(203, "person obtaining a copy of this software and associated documentation files")]
    found = licences.scan_licences(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    expected = {(100 + i, 2, family) for i, family in enumerate(WRAPPED)} | {(200, 1, "MIT"), (200, 2, "Apache")}
    assert {(r["doc_id"], r["line"], r["family"]) for r in found if r["doc_id"] < 201} == expected
    assert not [r for r in found if r["doc_id"] in (201, 202) or r["doc_id"] == 203 and r["similarity"] == 1]


def test_short_names_titles_and_more_families_are_found(spark):
    docs = [(f"# SPDX-License-Identifier: {name}\nimport os", {family}) for family, names in licences.SPDX_NAMES.items() for name in names]
    docs += [("// SPDX-License-Identifier: WTFPL\nint main", set()), ("SPDX-License-Identifier: OFL-1.1", set())]
    docs += [
        ("   Apache License\n   Version 2.0, January 2004\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", {"Apache"}),
        ("Creative Commons Attribution 4.0 International Public License\n\nBy exercising the Licensed Rights", {"CC BY"}),
        ("This is free and unencumbered software released into the public\ndomain.\n\nAnyone is free to copy", {"Unlicense"}),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(docs)], "doc_id long, text string")
    model = licences.fit_licence_model(rows.where("doc_id < 0"))
    found = {i: set() for i in range(len(docs))}
    for r in licences.find_licences(rows, model).collect():
        found[r["doc_id"]].add(r["family"])
    assert found == {i: family for i, (_, family) in enumerate(docs)}
