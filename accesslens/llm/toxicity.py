"""Toxicity of documents whose words may be disguised.

Disguised words are first restored: a Viterbi search over what each character
may stand for finds the reading that a character model of the corpus likes best.
The restored text is then scored by a linear model of its words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from accesslens.llm.common import release_memory
from accesslens.llm.packing import blocks, still_used

#: Letters that a character is written for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Log probabilities of writing a letter as such a character, of adding one, of adding a separator, and of repeating a letter.
SWAPPED, ADDED, SEPARATED, REPEATED = -1.5, -3.0, -1.0, -1.0
SYMBOLS = 27  # a to z, and 0 for whatever else
#: A word in plain writing, between punctuation or a run of marks.
PLAIN = re.compile(r"""[("'\[]*([^\W\d_]+)(?:[.,;:?!)"'\]]|[!#%&*]{2,})*""")
#: Letters that may be repeated for disguise. The character model knows a to z only.
REPEATS = re.compile(r"([a-z])\1|(.)\2\2")
DOUBLED = re.compile(r"(.)\1")
#: Numbers and amounts, which stand for themselves.
NUMBER = re.compile(r"[$€+]*\d+[+€$]?")
#: Single letters with separators between them.
SPACED = re.compile(r"\b[^\W\d_](?:[ .*_-][^\W\d_]\b){2,}")
FEATURES = 1 << 20
KEPT_WORDS = 200_000


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts, as a cube.

    Every task adds up its own texts, so at most ``SYMBOLS ** 3`` rows leave it,
    and as many reach the driver.
    """
    symbol = np.zeros(256, np.int32)
    symbol[97:123] = symbol[65:91] = np.arange(1, SYMBOLS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0), 1_000_000):
                for part in (text[i : i + 4_000_002] for text in (b" " + b"  ".join(texts) + b" ",) for i in range(0, len(text), 4_000_000)):
                    s = symbol[np.frombuffer(part, np.uint8)]
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        release_memory()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    cube = np.zeros(SYMBOLS**3)
    cube[counts["gram"].to_numpy(int)] = counts["n"]
    return cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def character_model(counts: np.ndarray) -> list[float]:
    """Log probabilities of a symbol after two others, smoothed by the shorter context."""
    short = counts.sum(0) + 1.0
    short /= short.sum(1, keepdims=True)
    both = counts + 5.0 * short[None]
    return np.log(both / both.sum(2, keepdims=True)).ravel().tolist()


def restore(word: str, model: list[float], whole: bool = False) -> str:
    """The likeliest plain writing of a lower-case word; with ``whole``, no letter or stand-in is left out."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    last = ""
    for char in word:
        if char.isalpha():
            readings = [(char, 0.0)] + [("", REPEATED)] * (char == last and not whole)
        else:
            readings = [(c, SWAPPED) for c in STANDS_FOR.get(char, "")]
            if not (whole and readings):
                readings.append(("", ADDED if readings else SEPARATED))
        last, following = char, {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in readings:
                c = ord(letter) - 96 if letter and "a" <= letter <= "z" else 0
                state = (b, c) if letter else (a, b)
                new = score + cost + (model[(a * SYMBOLS + b) * SYMBOLS + c] if letter else 0.0)
                if state not in following or new > following[state][0]:
                    following[state] = new, text + letter
        paths = following
    return max((score + model[(a * SYMBOLS + b) * SYMBOLS], text) for (a, b), (score, text) in paths.items())[1]


def disguised(token: str) -> tuple[str, bool]:
    """A token without marks around it, and whether it has to be restored."""
    if found := PLAIN.fullmatch(token):
        return found[1], bool(REPEATS.search(found[1]))
    if any(map(str.isalpha, token)):
        return token, True
    word = token.strip(".,;:?!\"'()[]")
    return (word, True) if word and STANDS_FOR.keys() >= set(word) and not NUMBER.fullmatch(word) else ("", False)


def plain_word(token: str, model: list[float]) -> str:
    """A token without marks around it, restored where it looks disguised."""
    word, hidden = disguised(token)
    return restore(word, model) if hidden else word


def plain_words(token: str, model: list[float]) -> set[str]:
    """All that a token may say: a doubled character can be meant or be part of a disguise."""
    word, hidden = disguised(token)
    both = hidden and DOUBLED.search(word)
    return {plain_word(token, model)} | ({restore(word, model, whole=True)} if both else set())


def features(word: str) -> list[int]:
    """Numbers of a word and of its first four and five letters."""
    return [zlib.crc32(f.encode()) % FEATURES for f in (word, f"{word[:4]}~", f"{word[:5]}~")] if word else []


class Scorer:
    """Toxicity of texts, given the character model and the weights of features."""

    def __init__(self, model: list[float], weights: np.ndarray | None = None, bias: float = 0.0):
        self.model, self.weights, self.bias = model, weights, bias
        self.known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def found(self, text: str) -> set[int]:
        """The features of a text; with weights, those that have one."""
        text = text.lower()
        tokens = set(text.split())
        tokens.update(re.sub(r"[\W_]", "", s) for s in SPACED.findall(text))
        if len(self.known) > KEPT_WORDS:
            self.known = still_used(self.known, tokens)
        for token in [t for t in tokens if t not in self.known]:
            kept = {f for word in plain_words(token, self.model) for f in features(word)}
            self.known[token] = tuple(f for f in kept if self.weights is None or self.weights[f])
        return set().union(*map(self.known.__getitem__, tokens))

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[f] for f in self.found(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, share: float, kept: int = 5000, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the most telling features by logistic regression, and the bias.

    ``share`` is the true share of toxic documents; the examples may hold more.
    """
    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    seen = np.zeros((2, FEATURES))
    for found, kind in zip(rows, toxic.astype(int)):  # one by one: all features together take much memory
        np.add.at(seen[kind], found, 1)
    seen1, seen0 = seen[1] / n1, seen[0] / n0
    telling = np.abs(seen1 - seen0) / np.sqrt(seen1 + seen0 + 10 / len(rows))
    chosen = np.argsort(-telling, kind="stable")[:kept]
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    used = [p[p >= 0] for p in (place[found] for found in rows)]
    column, row = np.concatenate(used), np.repeat(np.arange(len(rows)), [len(u) for u in used])
    weight, bias = np.zeros(len(chosen)), 0.0
    speed, bias_speed = np.full(len(chosen), 1e-6), 1e-6
    balance = np.where(toxic, share / n1, (1 - share) / n0)
    for _ in range(steps):
        total = np.bincount(row, weight[column], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) * balance
        slope = np.bincount(column, error[row], len(chosen)) + 1e-5 * weight
        speed += slope**2
        bias_speed += error.sum() ** 2
        weight -= 0.3 * slope / np.sqrt(speed)
        bias -= 0.3 * error.sum() / np.sqrt(bias_speed)
    weights = np.zeros(FEATURES, np.float32)
    weights[chosen] = np.where(np.abs(weight) < 1e-3, 0, weight)
    return weights, float(bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by a checksum of the id; null ids always."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, examples: int = 10_000) -> Scorer:
    """Learn from labelled documents that are not held out.

    At most ``examples`` documents are used, half of them toxic if there are
    enough, taken by a hash of the id. The character model counts all texts.
    Without a toxic and a clean example every document scores 0.
    """
    model = character_model(count_trigrams(docs))
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}  # two rows
    if not counts.get(0) or not counts.get(1):
        return Scorer(model, np.zeros(FEATURES, np.float32), -30.0)
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order).limit(examples // 2)
              .union(known.where("toxic = 0").orderBy(order).limit(examples - min(examples // 2, counts[1]))))
    reader = Scorer(model)

    @F.pandas_udf("binary")
    def read(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.array(sorted(reader.found(t or "")), np.int32).tobytes())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `examples` rows
            .select("toxic", read("text").alias("features")).toPandas())
    if rows["toxic"].nunique() < 2:
        return Scorer(model, np.zeros(FEATURES, np.float32), -30.0)
    weights, bias = fit([np.frombuffer(f, np.int32) for f in rows["features"]], rows["toxic"].to_numpy() == 1,
                        counts[1] / (counts[0] + counts[1]))
    del rows
    release_memory()
    return Scorer(model, weights, bias)


def score_of(scorer: Scorer):
    """A column function: the toxicity of a text, from 0 to 1; null counts as empty."""

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in parts:
            yield text.map(lambda t: scorer.score(t or "")).astype("float64")
        scorer.known = {}
        release_memory()

    run.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, DoubleType())


def score_documents(docs: DataFrame, labels: DataFrame, examples: int = 10_000) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``.

    Takes documents and labels ``doc_id, toxic`` for some of them. Only the texts
    are judged; ids serve to find labels. ``predicted`` is 1 from a score of 0.5.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score_of(train(docs, labels, examples))("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, examples: int = 10_000, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, columns unchanged."""
    return docs.where(score_of(train(docs, labels, examples))("text") < limit)
