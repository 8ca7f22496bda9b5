"""Credentials in texts: pattern candidates, sifted by a random forest.

Patterns find every string that could be a credential; many are hashes, paths, codes or
long words.  The forest tells them apart by the string's length, its character
transitions, how much of it dictionary words and whole words or numbers cover, whether it
is part of a path, and the words around it.  It learns from labelled findings.  The
dictionary holds the most frequent words of the documents themselves.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.spelling import word_counts
from tablewright.llm.tables import written

# Names of credentials, after which a value is assigned.
NAMES = r"(?:passw(?:or)?[dt]|kennwort|contrase(?:ñ|n)a|mot de passe|passphrase|pwd|secret|token|api_?key)"
# The password in a URL, what is assigned to a name that speaks of a credential, a bearer's token, or a long run of letters and digits.
CANDIDATE = re.compile(
    r"://[^\s/:@\"']*:(?P<url>[^\s/\"']+)@"
    r"|(?i:authorization\s*[:=]\s*[\"']?(?:bearer|basic|token)\s+)(?P<bearer>[^\s\"']+)"
    rf"|(?i:{NAMES})[\"']?\s*[:=]\s*"
    r"(?:(?P<quote>[\"'])(?P<quoted>[^\n]+?)(?P=quote)|[\"']?(?P<value>[^\s\"']+))"
    r"|(?<![A-Za-z0-9+/_.-])(?P<run>(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]{16,}=*)"
)
SECRET_WORDS = re.compile(rf"(?i){NAMES}|key|credential|auth|login")
HARMLESS_WORDS = re.compile(r"(?i)commit|sha|md5|hash|digest|checksum|revision|uuid|order|serial|isbn|file|version|build|example")
IN_URL = re.compile(r"//[^\s/:@]*:$")
ASSIGNED = re.compile(rf"(?i)(?:{NAMES}[\"']?\s*[:=]\s*[\"']?|authorization\s*[:=]\s*[\"']?(?:bearer|basic|token)\s+)$")
# Other words after a value: it stands in a sentence.
GOES_ON = re.compile(r"^[,;]?\s+[^\W\d_]{2,}(?:\s|[.,;!?]|$)")
PART = re.compile(r"[^-_./+=\s]+")
WHOLE = re.compile(r"[^\W\d_]?[^\W\d_A-Z]*|[A-Z]+|\d{1,4}")
PATH = re.compile(r"/[^/]*/|\.[a-z]{2,4}$|^[a-z]+/")
WORDS = frozenset(
    "access account admin archive article backup blue build change client cloud config data default demo dev document "
    "download example file green home host image index item key list local login main model name network new node "
    "note number order page part password photo placeholder port post product project public red release report "
    "sample secret server service session site source summer super system table team temp test text token update "
    "user value version video web welcome winter word work your".split()
)
#: Words in the dictionary that is taken from documents.
DICTIONARY_WORDS = 20_000
NEIGHBOURS = 32


def frequent_words(docs: DataFrame, most: int = DICTIONARY_WORDS, text_col: str = "text") -> frozenset[str]:
    """The most frequent words of three letters or more, counted over all of ``docs``; at most ``most``.

    Steps of frequency, a few hundred at any size, tell how rare a word may be.  Words of one step
    are taken together or not at all, so that no more than ``most`` come to the driver.
    """
    counts = word_counts(docs.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text")), shortest=3, least=3)
    counts = written(counts.withColumn("step", F.floor(F.log2("n") * 8)), "word-counts")
    least, taken = None, 0
    for step, words in sorted(counts.groupBy("step").count().collect(), reverse=True):
        taken += words
        if taken > most:
            break
        least = step
    return frozenset(row.word for row in counts.where(F.col("step") >= F.lit(least)).collect())


def _kind(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def features(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """Numbers that describe a candidate and the words around it."""
    kinds = [_kind(c) for c in value]
    pairs = max(len(value) - 1, 1)
    covered = sum(len(part) for part in re.findall(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+", value) if part.lower() in words)
    parts = PART.findall(value)
    return [
        len(value),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / pairs,
        len(set(zip(value, value[1:]))) / pairs,
        kinds.count(2) / len(value),
        kinds.count(1) / len(value),
        float(all(c in "0123456789abcdef-" for c in value)),
        covered / len(value),
        float(bool(PATH.search(value))),
        float(bool(SECRET_WORDS.search(before))),
        float(bool(HARMLESS_WORDS.search(before))),
        float(bool(ASSIGNED.search(before))),
        float(bool(IN_URL.search(before))),
        value.count(" ") / len(value),
        float(bool(GOES_ON.search(after))),
        float(bool(HARMLESS_WORDS.search(after))),
        sum(len(part) for part in parts if WHOLE.fullmatch(part)) / len(value),
        len(parts),
    ]


def candidates(text: str, words: frozenset[str] = WORDS) -> Iterator[tuple[int, int, list[float]]]:
    """Start, end and features of every string that could be a credential."""
    for found in CANDIDATE.finditer(text):
        kind = next(name for name in ("url", "bearer", "quoted", "value", "run") if found[name])
        start, end = found.span(kind)
        if kind in ("bearer", "value", "run"):
            end = start + len(text[start:end].rstrip(".,;:!?)"))
        if end > start:
            yield start, end, features(text[start:end], text[max(start - NEIGHBOURS, 0) : start], text[end : end + NEIGHBOURS], words)


def labelled_findings(number: int = 6000, seed: int = 11, words: frozenset[str] = WORDS) -> list[tuple[str, bool]]:
    """Made-up lines of text with one finding each, and whether it is a credential.

    They follow the public formats of access keys and tokens, and of the things scanners
    mistake for them.
    """
    pick = random.Random(seed)
    chars = lambda alphabet, n: "".join(pick.choices(alphabet, k=n))
    known = sorted(words)
    word = lambda: pick.choice(known)
    made_up = lambda least, most: chars(string.ascii_lowercase, pick.randint(least, most))
    # Names and compounds that no dictionary has, but that can be spoken.
    name = lambda: "".join(chars("bcdfghklmnprstvwz", 1) + chars("aeiou", 1) + chars("lnrst", pick.randint(0, 1)) for _ in range(pick.randint(1, 6)))
    cased = lambda: pick.choice([str, str.title, str.upper])(pick.choice([word, name])())
    lower_hex, mixed, upper = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    secrets = [
        lambda: "AKIA" + chars(upper, 16),
        lambda: "ghp_" + chars(mixed, 36),
        lambda: chars(mixed + "+/", 40),
        lambda: f'{pick.choice(["token", "secret", "api_key", "auth_token"])} {pick.choice("=:")} "{chars(lower_hex, pick.choice([32, 40, 64]))}"',
        lambda: f'{pick.choice(["password", "passwd", "pwd"])}{pick.choice(["=", ": ", " = "])}{chars(pick.choice([lower_hex, mixed, mixed + "!$%#"]), pick.randint(8, 24))}',
        lambda: f'{pick.choice(["password", "passwd", "pwd"])}{pick.choice(["=", ": ", " = "])}{made_up(1, 5)}{chars(string.digits, pick.randint(1, 3))}',
        lambda: f'{pick.choice(["postgres", "mysql", "https", "amqp"])}://{word()}:{made_up(3, 8)}{chars(mixed, pick.randint(2, 9))}@{word()}/{word()}',
        lambda: f'Authorization: {pick.choice(["Bearer", "Basic", "token"])} {chars(pick.choice([string.ascii_letters, mixed]), pick.randint(16, 60))}',
        lambda: f'{pick.choice(["Passwort", "Kennwort", "contraseña", "mot de passe"])}{pick.choice([": ", "="])}{chars(mixed + "!$%#", pick.randint(8, 20))}',
        lambda: f'{pick.choice(["password", "passphrase", "secret"])}{pick.choice(["=", ": ", " = "])}"{" ".join(made_up(3, 8) for _ in range(pick.randint(3, 6)))}"',
    ]
    harmless = [
        lambda: f'{pick.choice(["commit", "sha256", "md5", "checksum:", "revision"])} {chars(lower_hex, pick.choice([32, 40, 64]))}',
        lambda: "-".join(chars(lower_hex, n) for n in (8, 4, 4, 4, 12)),
        lambda: "/".join(pick.choice([word(), made_up(3, 8)]) for _ in range(pick.randint(2, 5))) + f"/{word()}{pick.randint(1, 999)}.{pick.choice(['html', 'png', 'py'])}",
        lambda: f"{word()}-{word()}-{word()}-{pick.randint(1, 2030)}",
        lambda: f"{word()}_{word()}_{word()}_v{pick.randint(1, 99)}",
        lambda: f'password{pick.choice(["=", ": "])}{pick.choice(["your", "example", "default", "test"])}_{pick.choice(["password", "value", "token"])}',
        lambda: f'{pick.choice(["password", "secret", "token"])}: {pick.choice([word(), made_up(1, 9)])}',
        lambda: f'{pick.choice(["password", "secret", "token"])}{pick.choice(["=", ": "])}"{" ".join(word() for _ in range(pick.randint(1, 4)))}"',
        lambda: f"https://{pick.choice(['user', 'name', 'login'])}:{pick.choice(['password', 'secret', 'token'])}@{word()}/{word()}",
        lambda: pick.choice("-_").join([cased(), *(pick.choice([cased, lambda: str(pick.randint(1, 2030))])() for _ in range(pick.randint(1, 4))), str(pick.randint(1, 2030)), cased()]),
        lambda: f"{name()}{pick.choice(['', '++', '-'])}{pick.randint(1, 9)}{pick.choice('_-')}{pick.randint(0, 30)}.{pick.randint(0, 30)}.{pick.randint(0, 9)}-{pick.randint(1, 20)}_{pick.choice(['amd64', 'arm64', 'i386', 'x86_64'])}",
        lambda: f'{pick.choice(["Password", "secret", "token", "Passwort"])}: {cased()} {word()} {cased()}',
        lambda: f"order {chars(string.ascii_uppercase, 3)}-{chars(string.digits, 14)}",
    ]
    lines = []
    for i in range(number):
        kind = i % 2 == 0
        after = pick.choice([f" {word()}", f" {word()} {word()}", "", "."])
        lines.append((f"{word()} {word()} {pick.choice(secrets if kind else harmless)()}{after}", kind))
    return lines


@dataclass
class Forest:
    """Trees as arrays: feature, threshold, children and the share of credentials of each node."""

    trees: list[np.ndarray]
    #: The dictionary that it was trained with.
    words: frozenset[str] = WORDS

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), int)
            while (inner := tree["left"][node] > 0).any():
                here = tree[node]
                right = rows[np.arange(len(rows)), here["feature"]] > here["threshold"]
                node = np.where(inner, here["left"] + right, node)
            total += tree["share"][node]
        return total / len(self.trees)


NODE = np.dtype([("feature", int), ("threshold", float), ("left", int), ("share", float)])


def grow_tree(rows: np.ndarray, labels: np.ndarray, random_state: np.random.Generator, depth: int) -> np.ndarray:
    """One tree on a bootstrap sample; each split looks at a third of the features."""
    nodes = [(0, 0.0, 0, 0.0)]
    sample = random_state.integers(len(rows), size=len(rows))
    waiting = [(0, sample, depth)]
    while waiting:
        place, chosen, left_depth = waiting.pop()
        truth = labels[chosen]
        best = None
        if left_depth and 0 < truth.sum() < len(truth):
            for feature in random_state.choice(rows.shape[1], max(rows.shape[1] // 3, 1), replace=False):
                order = np.argsort(rows[chosen, feature], kind="stable")
                values, hits = rows[chosen[order], feature], np.cumsum(truth[order])
                cut = np.flatnonzero(values[1:] > values[:-1])
                if len(cut):
                    size, rest = cut + 1, len(chosen) - cut - 1
                    impurity = hits[cut] * (1 - hits[cut] / size) + (hits[-1] - hits[cut]) * (1 - (hits[-1] - hits[cut]) / rest)
                    at = impurity.argmin()
                    if best is None or impurity[at] < best[0]:
                        best = impurity[at], feature, (values[cut[at]] + values[cut[at] + 1]) / 2
        if best is None:
            nodes[place] = (0, 0.0, 0, truth.mean())
            continue
        _, feature, threshold = best
        nodes[place] = (feature, threshold, len(nodes), truth.mean())
        right = rows[chosen, feature] > threshold
        waiting += [(len(nodes), chosen[~right], left_depth - 1), (len(nodes) + 1, chosen[right], left_depth - 1)]
        nodes += [(0, 0.0, 0, 0.0)] * 2
    return np.array(nodes, NODE)


def train_forest(
    findings: list[tuple[str, bool]], trees: int = 40, depth: int = 10, seed: int = 5, words: frozenset[str] = WORDS
) -> Forest:
    """Learn from lines whose candidates all are, or all are not, credentials."""
    found = [(row, label) for line, label in findings for _, _, row in candidates(line, words)]
    rows, labels = np.array([row for row, _ in found]), np.array([label for _, label in found], float)
    random_state = np.random.default_rng(seed)
    return Forest([grow_tree(rows, labels, random_state, depth) for _ in range(trees)], words)


def forest_for(docs: DataFrame, text_col: str = "text") -> Forest:
    """A forest whose dictionary are the frequent words of ``docs``."""
    words = frequent_words(docs, text_col=text_col) | WORDS
    return train_forest(labelled_findings(words=words), words=words)


def _secrets(texts: list[str | None], forest: Forest, threshold: float) -> list[list[tuple[int, int, float]]]:
    """Start, end and probability of the credentials in each text."""
    found = [(i, *candidate) for i, text in enumerate(texts) for candidate in candidates(text or "", forest.words)]
    result: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    if found:
        for (i, start, end, _), share in zip(found, forest.probability(np.array([row for *_, row in found]))):
            if share >= threshold:
                result[i].append((start, end, float(share)))
    return result


def scan_secrets(
    docs: DataFrame, forest: Forest, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row per credential: the id, ``start`` and ``length`` in characters, ``secret`` and ``probability``.

    Texts without any, null and empty ones included, give no row.  Null ids stay null,
    repeated rows give repeated findings, other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[1].to_pylist()
            found = [(i, *secret) for i, secrets in enumerate(_secrets(texts, forest, threshold)) for secret in secrets]
            columns = [
                batch[0].take(pa.array([i for i, *_ in found], pa.int64())),
                pa.array([start for _, start, _, _ in found], pa.int64()),
                pa.array([end - start for _, start, end, _ in found], pa.int64()),
                pa.array([texts[i][start:end] for i, start, end, _ in found], pa.string()),
                pa.array([share for *_, share in found], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "start", "length", "secret", "probability"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, start long, length long, secret string, probability double")


def without_secrets(text: Column, forest: Forest, threshold: float = 0.5, mark: str = "<secret>") -> Column:
    """``text`` with every credential replaced by ``mark``; nulls stay null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        clean = []
        for text, secrets in zip(texts, _secrets(texts.tolist(), forest, threshold)):
            for start, end, _ in reversed(secrets):
                text = text[:start] + mark + text[end:]
            clean.append(text)
        return pd.Series(clean, dtype=object)

    return replace(text)
