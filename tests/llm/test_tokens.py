"""Word tables, chunked encoding, piece counts and packing against the tokenizer and brute force."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.bpe import ChunkStore, Decoder, cut_places, encode_documents
from tablewright.llm.packing import best_fit_decreasing, fewest_sequences, pack_documents, pack_pieces
from tablewright.llm.tables import tokenizer_file
from tablewright.llm.token_counts import PieceAutomaton, count_tokens
from tablewright.llm.vocabulary import word_ids

# Made up for the test: letters, marks, special tokens and white space in any order.
ALPHABET = ["a", "the", "É", "ß", "İ", "Σ", "\u0301", "'s", "'", ".", ",", "!<", "<|endoftext|>", " ", "  ", "\n", "\x1c", "\x85", "漢", "🙂", "7", "%%"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ["", " ", "word"] + ["".join(pick.choices(ALPHABET, k=pick.randint(1, 80))) for _ in range(400)] + ["the same passage again " * 40] * 3


def test_chunked_encoding_is_exact(tokenizer, texts):
    with open(tokenizer_file(), encoding="utf-8") as file:
        store, decoder = ChunkStore(word_ids(file.read()), mean_chars=16), Decoder(tokenizer)
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        encoded = store.encode(text)
        assert np.frombuffer(encoded, "<u4").tolist() == ids
        assert decoder.decode(encoded) == tokenizer.decode(ids, skip_special_tokens=False)
    assert store.reused > 0


def test_cuts_depend_on_nearby_text_only():
    body = "".join(random.Random(1).choices("abcdefgh ", k=5000))
    own = {c for c in cut_places(body, 64) if 16 <= c < len(body)}
    assert len(own) > 20
    assert {c - 100 for c in cut_places("x" * 100 + body, 64)} >= own


def test_automaton_counts_greedy_pieces():
    pieces = ["a", "b", "c", "ab", "abc", "bcd</w>", "ca</w>", "bb"]

    def greedy(word):
        count = 0
        while word:
            size = max((len(p) for p in pieces if "<" not in p and word.startswith(p)), default=1)
            size = len(word) if word + "</w>" in pieces else size
            word, count = word[size:], count + 1
        return count

    automaton, pick = PieceAutomaton(pieces), random.Random(2)
    for word in ("".join(pick.choices("abcd", k=pick.randint(0, 12))) for _ in range(3000)):
        assert automaton.count(word) == greedy(word)


def test_packing_places_every_token_once(spark, tokenizer):
    rows = [(None, None), (1, ""), (2, "the " * 100), (2, "the " * 100)] + [(i, "word " * (i % 50)) for i in range(3, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as piece")
    packed = pack_documents(docs, capacity=64, end_token=1).toPandas()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    assert packed["length"].sum() == sum(len(ids[i]) for i, _ in rows)
    for row in packed[packed["doc_id"].notna()].itertuples():
        part = ids[int(row.doc_id)][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and row.start == 64 * row.piece
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64


def test_groups_exchange_pieces_with_gaps(spark):
    pick = np.random.default_rng(4)
    lengths = pick.integers(1, 101, 3000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = pack_pieces(pieces, 100, group_size=300).toPandas()
    assert len(packed) == 3000 and packed.groupby("sequence_id")["length"].sum().max() <= 100
    assert packed["sequence_id"].nunique() <= 1.02 * fewest_sequences(lengths, 100)


def test_bound_never_exceeds_a_packing():
    pick = np.random.default_rng(5)
    for _ in range(200):
        lengths = pick.integers(1, 21, pick.integers(1, 40))
        sequence, _ = best_fit_decreasing(lengths, 20)
        assert fewest_sequences(lengths, 20) <= sequence.max() + 1


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, "")], "doc_id int, text string").selectExpr("*", "'x' as ids", "0 as n_tokens")
    assert sorted(r.n_tokens for r in count_tokens(docs).collect()) == [0, 0, 2]
    assert sorted(r.n_tokens for r in encode_documents(docs).collect()) == [0, 0, 2]
    for operator in (count_tokens, encode_documents, lambda d: pack_documents(d, 8, 1)):
        assert operator(docs.where("false")).count() == 0


def test_other_tokenizers_get_whole_texts(spark, texts):
    path = tokenizer_file(name="byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate([*texts[:150], "Two  Words\n"])), "doc_id long, text string")
    ids = {i: other.encode(text, add_special_tokens=False).ids for i, text in docs.collect()}
    rows = encode_documents(docs, path).collect()
    assert {r.doc_id: r.ids for r in rows} == ids
    assert all(r.decoded == other.decode(ids[r.doc_id], skip_special_tokens=False) for r in rows)
    sizes = pack_documents(docs, 4096, 50256, path).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, sizes)) == {i: len(found) + 1 for i, found in ids.items()}
    assert {r.doc_id for r in count_tokens(docs, path).where("n_tokens > 0").collect()} == {i for i, found in ids.items() if found}


def test_packing_goes_on_while_sequences_are_saved(spark):
    """Pieces of a third to a half leave gaps in most groups, which the groups exchange."""
    pick = np.random.default_rng(6)
    lengths = pick.integers(30, 56, 4000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = pack_pieces(pieces, 100, group_size=100).toPandas()
    assert sorted(packed["doc_id"]) == list(range(4000)) and packed.groupby("sequence_id")["length"].sum().max() <= 100
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    alone = pack_pieces(pieces, 100, group_size=10_000).select("sequence_id").distinct().count()
    assert packed["sequence_id"].nunique() <= 1.02 * alone
