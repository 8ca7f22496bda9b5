"""Spelling variants against brute force."""

import random
import re
from binascii import crc32
from collections import Counter

from tablewright.llm.spelling import document_words, near_words, one_edit_apart, spelling_forms, word_counts

DOCS = "doc_id long, text string"


def _one_edit(word, letters):
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1 :]
        for letter in letters:
            yield word[:i] + letter + word[i:]
            yield word[:i] + letter + word[i + 1 :]


def _near(words):
    letters = {letter for word in words for letter in word}
    return {word: {near for near in _one_edit(word, letters) if near in words and near != word} for word in words}


def _forms(counts):
    near, forms = _near(counts), {}
    for word in counts:
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (form, root, counts[word], len(near[word]), counts[form] if form else None)
    return rows


def _vocabulary(pick, size, letters="abcdeéÀ", longest=11):
    words = {"".join(pick.choices(letters, k=pick.randint(5, longest))) for _ in range(size)}
    for word in list(words):
        words.update(pick.sample(sorted(w for w in _one_edit(word, letters) if len(w) >= 5), 3))
    return sorted(words)


def test_forms_match_brute_force(spark):
    pick = random.Random(13)
    counts = {word: pick.choice([3, 4, 6, 7, 12, 25, 50, 100, 10**12]) for word in _vocabulary(pick, 500)}
    # A long chain of forms, and words far longer than any real one.
    counts |= {"q" * (5 + i): 3 * 2**i for i in range(20)} | {"xy" * 3000: 5, "xy" * 3000 + "z": 10}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(words).collect()}
    assert got == _forms({w: n for w, n in counts.items() if len(w) < 100}) | {
        "xy" * 3000: ("xy" * 3000 + "z",) * 2 + (5, 1, 10), "xy" * 3000 + "z": (None, "xy" * 3000 + "z", 10, 1, None),
    }


def test_parts_dealt_out_more_finely_give_the_same_pairs(spark):
    words = _vocabulary(random.Random(5), 60, letters="ab", longest=9)
    found = near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long"), part_words=4).collect()
    pairs = [(r.word, r.near) for r in found]
    assert len(set(pairs)) == len(pairs)
    assert set(pairs) == {(word, near) for word, others in _near(set(words)).items() for near in others}


def test_where_the_edit_lies():
    assert [one_edit_apart("words", other) for other in ("wards", "word", "swords", "wordss", "words", "worsd", "wo")] == [1, 4, 0, 5, None, None, None]


def test_words_are_counted_over_all_texts(spark):
    pick = random.Random(4)
    pool = ["Straße", "straße", "GRÖSSE", "naïve", "café", "cafés", "words", "it's", "Œuvre", "x1yzzy", "hello", "Hello", "a" * 9000]
    rows = [(i, " ".join(pick.choices(pool, k=60))) for i in range(80)] + [(None, "hello words"), (3, None), (4, ""), (5, "hello " * 500)]
    rows += rows[:5]
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{word}".encode())
            if h % 7 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as word", "1 as n").repartition(4)
    got = {r.word: r.n for r in word_counts(docs, slip_every=7).collect()}
    assert got == {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def test_a_word_loses_one_character_at_most():
    # Every word slips, and what is left of the longer one is the shorter one.
    shorter = "a" * 8
    assert document_words(1, f"{shorter}a {shorter}", slip_every=1, shortest=5) == {shorter: 1, shorter[1:]: 1}


def test_no_documents_give_no_words(spark):
    assert spelling_forms(word_counts(spark.createDataFrame([], DOCS))).count() == 0
