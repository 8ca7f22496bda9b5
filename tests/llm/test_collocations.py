"""Collocations against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tablewright.llm import collocations as mining

DOCS = "doc_id long, text string, lang string"


def _phrase_counts(rows, longest):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        plain = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for run in re.split(r"[.,;:!?\x0a-\x0d]", plain):
            words = re.findall(r"[^\x20\x09]+", run)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def _collocations(counts, totals, least):
    found = {}
    frequent = {key: n for key, n in counts.items() if n >= least}
    for (lang, words), a in frequent.items():
        if len(words) < 2:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        longer = (n for (other, text), n in frequent.items() if other == lang and len(text) > len(words)
                  and any(text[i : i + len(words)] == words for i in range(len(text))))
        if not any(100 * n >= 80 * a for n in longer):
            found[lang, " ".join(words)] = (a, l, r, totals[lang], score)
    return found


def _texts(pick):
    vocabulary = ["the", "The", "of", "new", "york", "Élan", "élan", " x", "a\x00b", "tick", "日本", "."]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]
    text = "".join(pick.choice(vocabulary) + pick.choice(marks) for _ in range(pick.randrange(120)))
    return text + pick.choice(["", "new york city hall", "NEW YORK times"]) * pick.randrange(4)


def test_collocations_match_brute_force(spark):
    pick = random.Random(11)
    rows = [(i, _texts(pick), pick.choice(["en", "fr", None])) for i in range(120)]
    rows += [(None, None, "en"), (0, "", None), (0, "...", "de"), *rows[:10], (7, "tick tick tick " * 3000, "fr")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as phrase", "1 as n", "2 as runs").repartition(5)
    phrases = mining.frequent_phrases(docs, least=6, filter_bits=1 << 10)
    counts, totals = _phrase_counts(rows, 4)
    got = {(r.lang, r.phrase): r.n for r in phrases.collect()}
    expected = {(lang, " ".join(words)): n for (lang, words), n in counts.items() if n >= 6}
    assert got == expected | {(lang, None): n for lang, n in totals.items()}
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in mining.collocations(phrases).collect()}
    assert len(found) > 20 and found == _collocations(counts, totals, 6)


def test_no_documents_and_no_text_give_no_phrases(spark):
    empty = spark.createDataFrame([], DOCS)
    assert mining.collocations(mining.frequent_phrases(empty)).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " \t ", "en")], DOCS)
    assert mining.collocations(mining.frequent_phrases(blank, least=1)).count() == 0


def test_counts_beyond_64_bits_after_multiplying(spark):
    big = 4 * 10**18
    rows = [("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1), ("en", None, 1, big)]
    found = mining.collocations(spark.createDataFrame(rows, "lang string, phrase string, length int, n long")).collect()
    assert [(r.phrase, r.score) for r in found] == [("a b", 2_000_000 * (big - 1) // (2 * big))]


def test_long_texts_are_cut_between_runs(monkeypatch):
    pick = random.Random(3)
    texts = [_texts(pick) for _ in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 60), pa.array(texts)], names=["lang", "runs"])

    def counted():
        counts = Counter()
        for out in mining._counting(3)(iter([batch])):
            counts.update(dict(zip(out["phrase"].to_pylist(), out["n"].to_pylist())))
        return counts

    whole = counted()
    monkeypatch.setattr(mining, "BLOCK_BYTES", 50)
    assert counted() == whole and len(whole) > 50


def test_runs_keep_neighbouring_places():
    block = mining.Block([b"a b c d e f.g h"])
    starts = np.array([1, 1, 0, 1, 1, 1, 0, 1, 0, 0], bool)  # of phrases of one word
    assert block.runs(starts, 1).to_pylist() == [b"a b . d e f ."]
