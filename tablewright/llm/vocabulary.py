"""Word-level access to a lower-casing BPE vocabulary with word ends.

Such a tokenizer drops white space and never joins text across it, so the ids of
a text are the ids of its white-space separated words in order.  Words repeat a
lot, so each worker process keeps the results of the words it has seen.
A tokenizer of another kind gets whole texts instead.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

# Latin letters, whose lower case and composed form depend on nothing around them.
LATIN_LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch
# Marks that form one unit: no apostrophe (of 's, 'll, ...), no start of a special token.
MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
# Characters that str.split() takes for white space and the tokenizers don't.
OTHER_SPLITS = re.compile("[\x1c-\x1f]")
LONGEST_KEPT = 64
# What a tokenizer has to do to texts for its ids to be those of the words: clean them in these
# steps and split them by this pattern.
CLEANING = ["NFC", "Replace", "Lowercase"]
UNIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (a few MB), so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_tokenizer(text: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def goes_by_words(tokenizer: Tokenizer) -> bool:
    """Whether the ids of any text are those of its white-space separated words in order."""
    settings = json.loads(tokenizer.to_str())
    cleaning, splitting = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    steps, splits = cleaning.get("normalizers", []), splitting.get("pretokenizers", [])
    return (
        [step["type"] for step in steps] == CLEANING
        and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and [split["type"] for split in splits] == ["Split", "ByteLevel"]
        and (splits[0]["pattern"], splits[0]["behavior"], splits[0]["invert"]) == ({"Regex": UNIT_PATTERN}, "Removed", True)
        and not splits[1]["add_prefix_space"]
        and not splits[1]["use_regex"]
        and settings["model"]["type"] == "BPE"
        and not any(token["normalized"] or token["lstrip"] or token["rstrip"] for token in settings["added_tokens"])
    )


class WordTable(dict):
    """Results by word, worked out when first asked for; emptied when it holds ``limit`` words.

    To be used by word only if ``by_words`` is true.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.limit = limit
        self.by_words = goes_by_words(tokenizer)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._bytes = {i: to_bytes(chr(i))[0][0] for i in range(0xC0, 0x100)}

    def __missing__(self, word: str):
        stem = word.rstrip(MARKS)
        lower = stem.lower()
        if not stem:
            result = self.of_units([word])
        elif lower.isalpha() and (lower.isascii() or LATIN_LETTERS(lower)):
            if len(stem) < len(word):
                result = self[lower] + self[word[len(stem) :]]
            elif lower != word:
                result = self[lower]
            else:
                result = self.of_units([word if word.isascii() else word.translate(self._bytes)])
        else:
            result = self.of_other(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = result
        return result

    def units(self, word: str) -> list[str]:
        """The byte-level units that merges never cross."""
        cleaner, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        clean = cleaner.normalize_str(word) if cleaner else word
        return [unit for unit, _ in splitter.pre_tokenize_str(clean)] if splitter else [clean]

    def takes_whole(self, text: str) -> bool:
        """Whether ``text`` can't be taken word by word."""
        return not self.by_words or OTHER_SPLITS.search(text) is not None

    def of_units(self, units: list[str]):
        raise NotImplementedError

    def of_other(self, word: str):
        return self.of_units(self.units(word))


class WordIds(WordTable):
    """Token ids by word, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())] if self.by_words else []

    def of_units(self, units: list[str]) -> bytes:
        return b"".join([self.packed[t.id] for unit in units for t in self.model.tokenize(unit)])

    def of_other(self, word: str) -> bytes:
        return self.whole(word)

    def whole(self, text: str) -> bytes:
        """Ids from the tokenizer itself, special tokens in the text included."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.takes_whole(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(text: str) -> WordIds:
    """The worker process's table for the tokenizer with this file text."""
    return WordIds(load_tokenizer(text))
