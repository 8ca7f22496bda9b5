"""License scans: fixed phrases against brute force, notices on edited copies."""

import random
import re

from tablewright.llm.license_notices import NOTICES
from tablewright.llm.license_scan import NoticeIndex, fixed_phrase, known_notices, scan_licenses, word_documents

DOCS = "doc_id long, text string"
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"), ("twice", "la la land la")]


def _words(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def _places(words):
    return sorted(
        (i, label) for label, phrase in PHRASES for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_fixed_phrases_match_brute_force(spark):
    pick = random.Random(12)
    pool = ["under", "the", "MIT", "License", "apache", "license", "version", "2", "cc", "by", "nc", "la", "land", "é", "20", *(p for _, p in PHRASES)]
    marks = [" ", "-", ", ", "\n", "\x7f", "_", "…"]
    rows = [(i, "".join(pick.choice(pool) + pick.choice(marks) for _ in range(pick.randrange(60)))) for i in range(150)]
    rows += [(None, "cc by nc"), (900, None), (901, ""), (902, " \n"), (903, "cc-by-nc " * 5000), *rows[:5]]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as findings", "1 as n_words")
    got = scan_licenses(docs, [fixed_phrase(label, text) for label, text in PHRASES]).collect()
    found = sorted(((r.doc_id, r.n_words, sorted((f.word, f.label) for f in r.findings if f.fixed)) for r in got), key=repr)
    assert found == sorted(((i, len(_words(text)), _places(_words(text))) for i, text in rows), key=repr)
    assert scan_licenses(docs.where("false"), [fixed_phrase("a", "b c")]).count() == 0


def test_notices_are_found_in_edited_copies_and_nowhere_else():
    index = NoticeIndex(known_notices(), {})
    pick = random.Random(2)
    for label, text, _ in NOTICES:
        _, found = index.find(f"Some words before.\n# {text.upper()}\nand some after")
        assert [(f[0], f[2]) for f in found if f[3] == 1] == [(label, 3)]
    # A word left out and others added, as when a notice names the project.
    apache = "Licensed under the Apache License, Version 2.0; you may not ever use these files except in compliance with the License"
    assert [f[0] for f in index.find(apache)[1]] == ["apache-2"]
    words = [word for _, text, _ in NOTICES for word in text.split()]
    assert index.find(" ".join(pick.choice(words) for _ in range(5000)))[1] == []
    assert index.find("You need a license to drive. The general public may redistribute free software, version 3 or later.")[1] == []


def test_rare_words_are_counted_over_all_documents(spark):
    docs = spark.createDataFrame([(1, "The MIT, the mit"), (2, "the end"), (3, None)], DOCS).repartition(3)
    assert word_documents(docs, [b"the", b"mit", b"gone"]) == {b"the": 2, b"mit": 1}
