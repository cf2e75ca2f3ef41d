"""Passages that occur more than once: seeds on winnowed anchors, then extension."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import spread_join, staged
from accesslens.llm.packing import blocks

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_random = np.random.default_rng(11)
BYTE_CODES = np.where(SPACE, np.uint64(0), _random.integers(0, 2**64, 256, np.uint64))
#: Odd multipliers of the hashes over bytes and over words.
BYTE_STEP, WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Bits of the filters that tell which anchors to look at; each has this size for any corpus.
FILTER_BITS = 1 << 27


@lru_cache(8)
def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(step: int, n: int) -> np.ndarray:
    """``step`` to the powers from 0 to ``n - 1``, modulo 2**64."""
    return _powers(step, 1 << max(20, (n - 1).bit_length()))[:n]


def inverse(step: int) -> int:
    return pow(step, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(data: bytes, part: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (between ASCII white space) of a text in UTF-8, and its first byte's place."""
    found, places, at = [np.array([], np.uint64)], [np.array([], np.int64)], 0
    while at < len(data):
        end = at + part
        while end < len(data) and not SPACE[data[end]]:  # don't cut a word
            end += 1
        raw = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        gap = SPACE[raw]
        starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
        if len(starts):
            terms = BYTE_CODES[raw] * powers(BYTE_STEP, len(raw))
            found.append(mixed(np.add.reduceat(terms, starts) * powers(inverse(BYTE_STEP), len(raw))[starts]))
            places.append(starts + at)
        at = end
    return np.concatenate(found), np.concatenate(places)


class Runs:
    """Hashes of runs of words, of any length, from sums over all words."""

    def __init__(self, words: np.ndarray):
        self.total = np.append(np.uint64(0), np.cumsum(words * powers(WORD_STEP, len(words)), dtype=np.uint64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * powers(inverse(WORD_STEP), len(self.total))[starts])


def anchors(runs: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the place of the least one, the first of equals."""
    least, done = runs, 1  # minimum over `done` hashes from each place
    while done < width:
        more = min(done, width - done)
        least, done = np.minimum(least[: len(least) - more], least[more:]), done + more
    at = np.arange(len(least))
    views = np.lib.stride_tricks.sliding_window_view(runs, width)
    place = np.zeros(len(least), np.int64)
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    while len(new):  # where the least hash changes, or has left the window and its equal follows
        place[new] = new + (views[new] == least[new, None]).argmax(1)
        place = np.maximum.accumulate(place)
        gone = place < at
        new = np.flatnonzero(gone & ~np.append(False, gone[:-1]))
    return place


class Seeds:
    """The seeds of a block of texts: neighbouring windows that share an anchor.

    Each window of ``window`` words is represented by one of its runs of
    ``seed`` words, the anchor. Equal windows have equal anchors at the same
    place in them, so only texts that share an anchor can share a window.
    ``span`` identifies all words of a seed's windows: seeds with equal spans
    match as far as the seed goes, both ways.
    """

    def __init__(self, texts: list[bytes], window: int, seed: int):
        sizes = np.array([len(t) + 1 for t in texts])
        words, places = word_hashes(b" ".join(texts))
        self.window, self.runs = window, Runs(words)
        text = np.searchsorted(np.cumsum(sizes), places, "right")
        empty = np.array([], np.int64)
        self.text = self.start = self.count = self.first = empty
        self.anchor = self.span = np.array([], np.uint64)
        n = len(words) - window + 1
        if n < 1:
            return
        at = np.arange(len(words) - seed + 1)
        hashes = self.runs.hashes(at, at + seed)
        place = anchors(hashes, window - seed + 1)
        inside = text[:n] == text[window - 1 :]
        new = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (text[1:n] != text[: n - 1]))
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], n)
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        self.first, self.count, self.text = starts, ends - starts, text[starts]
        self.start = starts - np.searchsorted(text, self.text)
        self.anchor = hashes[place[starts]]
        ahead = (place[starts] - starts).astype(np.uint64)
        self.span = mixed(self.runs.hashes(starts, ends + window - 1) + (ahead << np.uint64(8)) + self.count.astype(np.uint64))


def _filter_place(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(20)).astype(np.int64) & (FILTER_BITS - 1)


def anchor_filter(chosen: DataFrame) -> np.ndarray:
    """A bitmap of the anchors in column ``anchor``; its size does not depend on their number."""
    place = F.expr(f"(shiftrightunsigned(anchor, 20) & {FILTER_BITS - 1}L) + 1")  # bitmaps count from 1
    parts = (chosen.select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def repeated_windows(docs: DataFrame, window: int = 35, seed: int = 12) -> DataFrame:
    """Where the windows start that occur more than once: ``name, spans``.

    ``docs`` has columns ``name`` (long) and ``text``. ``spans`` lists
    ``start * 64 + count`` for neighbouring windows, in no order.

    First, all seeds are counted by anchor. Anchors that occur once need no
    further look. Where all seeds of an anchor have the same span, the match goes
    on to both ends and the span is compared as a whole; where spans differ, a
    passage begins or ends nearby, and the seeds are extended window by window.
    Two filters of fixed size carry that choice to the texts; as they only choose
    between two exact ways, a false hit costs time but changes no result.
    """
    if window - seed > 62:
        raise ValueError("a seed may stand for at most 63 windows")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch.column(0), 1_000_000):
                found = Seeds(texts, window, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor.view(np.int64)), pa.array(found.span.view(np.int64))], names=["anchor", "span"])

    seeds = docs.select("text").mapInArrow(read, "anchor long, span long")
    shared = staged(seeds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
                    .where("n > 1").select("anchor", F.expr("low <> high").alias("partly")), "shared-anchors")
    spark = docs.sparkSession
    filters = spark.sparkContext.broadcast((anchor_filter(shared), anchor_filter(shared.where("partly"))))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, partly = filters.value
        for batch in batches:
            for first, texts in blocks(batch.column(1), 1_000_000):
                found = Seeds(texts, window, seed)
                names = batch.column(0)[first : first + len(texts)].to_numpy()
                place = _filter_place(found.anchor)
                bit = np.uint8(1) << (place & 7).astype(np.uint8)
                some, part = (f[place >> 3] & bit > 0 for f in (known, partly))
                whole, split = np.flatnonzero(some & ~part), np.flatnonzero(some & part)
                each = np.repeat(split, found.count[split])
                step = np.arange(len(each)) - np.repeat(np.cumsum(found.count[split]) - found.count[split], found.count[split])
                at = found.first[each] + step
                key = np.concatenate([found.span[whole], found.runs.hashes(at, at + window)])
                spans = np.concatenate([found.start[whole] * 64 + found.count[whole], (found.start[each] + step) * 64 + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(names[found.text[np.append(whole, each)]]), pa.array(spans)],
                    names=["key", "name", "span"])

    matches = staged(docs.select("name", "text").mapInArrow(extend, "key long, name long, span long"), "passage-matches")
    again = matches.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("again", F.lit(True))
    return spread_join(matches, again, "key", "n").where("again").groupBy("name").agg(F.collect_list("span").alias("spans"))


def covered(spans: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the windows that ``spans`` lists."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, spans >> 6, 1)
    np.add.at(change, (spans >> 6) + (spans & 63) + window - 1, -1)
    return np.cumsum(change[:n]) > 0


def drop_repeated_passages(docs: DataFrame, window: int = 35, seed: int = 12) -> DataFrame:
    """Every text without the passages that occur more than once.

    A word goes if any ``window`` consecutive words around it also start
    anywhere else, in another document or the same. Words lie between ASCII
    white space. Returns ``doc_id, text, n_words, n_removed``: the words left,
    joined by single spaces. Null and empty texts have no words; repeated rows
    are each other's copies; an empty table gives an empty result. Texts and
    windows are told apart by 64-bit hashes.
    """
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("name"))
    spans = repeated_windows(named, window, seed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                rows = []
                for text, found in zip(texts, batch.column(2)[first : first + len(texts)]):
                    words = text.split()
                    n, kept = len(words), words
                    if found.is_valid:
                        gone = covered(found.values.to_numpy(), window, n)
                        kept = list(compress(words, (~gone).tolist()))
                    rows.append((b" ".join(kept), n, n - len(kept)))
                text, n, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(texts)], pa.array(text, pa.binary()).cast(pa.string()),
                     pa.array(n, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return (named.join(spans, "name", "left").select(F.col("doc_id").cast("long"), "text", "spans")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
