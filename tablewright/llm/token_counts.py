"""Word-piece counts of texts by greedy longest match, in one pass over each word.

The vocabulary is a trie.  Where the next character leads nowhere, a failure link
names the node of the text that remains once the pieces certain by then are taken
off, and a number by its side says how many pieces those are.  So a word is read
once, character by character, and no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.tables import tokenizer_file
from tablewright.llm.vocabulary import WordTable, broadcast_tokenizer, load_tokenizer

WORD_END = "</w>"


class PieceAutomaton:
    """Counts the greedy pieces of a word.

    Pieces that end in ``</w>`` match only at the end of a word, others anywhere.
    A character that starts no piece is a piece of its own.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        inner, self.final = set(), set()
        for piece in pieces:
            ends, node = piece.endswith(WORD_END), 0
            for char in piece.removesuffix(WORD_END):
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                node = self.next[node][char]
            (self.final if ends else inner).add(node)
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque((0, char, node) for char, node in self.next[0].items())
        while queue:  # by depth, so that the links of shorter texts are there
            parent, char, node = queue.popleft()
            queue.extend((node, c, n) for c, n in self.next[node].items())
            if node in inner or parent == 0:
                self.fail[node], self.popped[node] = 0, 1
            else:
                self.fail[node], self.popped[node] = self.step(self.fail[parent], char, self.popped[parent])

    def step(self, node: int, char: str, count: int) -> tuple[int, int]:
        """The node after ``char`` and the pieces taken off by then."""
        while (to := self.next[node].get(char)) is None:
            if node == 0:
                return 0, count + 1
            count += self.popped[node]
            node = self.fail[node]
        return to, count

    def count(self, word: str) -> int:
        node = count = 0
        for char in word:
            node, count = self.step(node, char, count)
        while node:
            if node in self.final:
                return count + 1
            count += self.popped[node]
            node = self.fail[node]
        return count


class WordCounts(WordTable):
    """Piece counts by word."""

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self.automaton = PieceAutomaton(tokenizer.get_vocab(with_added_tokens=False))

    def of_units(self, units: list[str]) -> int:
        return sum(map(self.automaton.count, units))

    def of_text(self, text: str) -> int:
        if self.takes_whole(text):
            return self.of_other(text)
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_counts(text: str) -> WordCounts:
    return WordCounts(load_tokenizer(text))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id and ``n_tokens``, the number of greedy pieces of the whole text.

    A null or empty text has 0 tokens, a null id stays null, repeated rows are all
    returned, other columns are ignored.
    """
    source = broadcast_tokenizer(docs.sparkSession, tokenizer_file(tokenizer))
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(source.value)
        for batch in batches:
            sizes = pa.array([counts.of_text(text.as_py() or "") for text in batch[1]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[0], sizes], names=[id_col, "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, n_tokens bigint")
