"""Byte-level BPE: encoding by replaying merges over a corpus, and decoding."""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import staged
from accesslens.llm.packing import blocks, still_used

#: The split pattern of the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes as white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stretches that no match of the pattern crosses: a word with the space before it, or white space.
STRETCH = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Ids of the stretches met last are kept, up to so many in each Python worker.
KEPT_STRETCHES = 400_000
#: Words of more letters than this are merged one by one.
LONG_WORD = 2000


class MergeReplay:
    """The merges of a rank file, replayed over many words at a time."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.stretches = re.compile(STRETCH).findall if pattern == PATTERN else lambda text: [text] if text else []
        self.whole_words = pattern == PATTERN  # which takes a run of letters as one
        self.vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.vocabulary[i] = token
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.width = len(self.vocabulary)
        pairs = {ranks[t[:i]] * self.width + ranks[t[i:]]: r
                 for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.merges = pairs
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        byte = np.arange(256)
        self.first = self.rank(self.single[np.repeat(byte, 256)], self.single[np.tile(byte, 256)])  # of pairs of bytes
        self.known: dict[str, bytes] = {}  # ids by stretch or word, as unsigned 32-bit numbers

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, -1 for pairs that don't merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words at once; returns their ids in a row, and where each word starts.

        An index holds, for every merge, the positions in all words where its
        pair stands. Merges are applied in rank order; each changes only the
        pairs beside it, which are added to the index. If a word has a pair more
        than once, its first one is merged and the others wait, since the merge
        may have made a pair of a lower rank.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(lengths)
        n = len(data)
        token = np.append(self.single[data], -1)
        word = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n  # position n stands for "none"
        before[ends - lengths] = n
        into = np.full(n + 1, -1)
        inner = np.flatnonzero(after[:n] < n)
        into[inner] = self.first[data[inner].astype(np.int64) * 256 + data[inner + 1]]
        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def add(positions: np.ndarray) -> None:
            ranks = into[positions]
            some = ranks >= 0
            positions, ranks = positions[some], ranks[some]
            order = ranks.argsort(kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else []
            for a, b in zip(cuts, cuts[1:]):
                r, found = int(ranks[a]), positions[a:b]
                if r not in index:
                    heapq.heappush(waiting, r)
                index[r].append(found)

        waiting: list[int] = []
        add(inner)
        while waiting:
            r = heapq.heappop(waiting)
            found = index.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[into[at] == r]
            if not len(at):
                continue
            if len(at) > 1 and (again := word[at[1:]] == word[at[:-1]]).any():
                heapq.heappush(waiting, r)
                index[r].append(at[1:][again])
                at = np.delete(at, np.flatnonzero(again) + 1)
            gone = after[at]
            right, left = after[gone], before[at]
            token[at], token[gone] = r, -1
            after[at], into[gone] = right, -1
            before[right] = at
            left, into_right = left[left < n], at[right < n]
            changed = np.concatenate([into_right, left])
            into[at] = -1
            into[changed] = self.rank(token[changed], token[after[changed]])
            into[n] = -1
            add(changed)
        alive = np.flatnonzero(token[:n] >= 0)
        return token[alive], np.searchsorted(alive, ends - lengths)

    def replay_long(self, word: bytes) -> np.ndarray:
        """Merge one long word, such as a line of a million equal signs; returns its ids.

        A pair may stand in it many times, so the index is a heap of rank and
        position, and the time hardly grows faster than the word.
        """
        n = len(word)
        data = np.frombuffer(word, np.uint8).astype(np.int64)
        pair = np.append(self.first[data[:-1] * 256 + data[1:]], -1)
        token, into = array("i", self.single[data].tolist()), array("i", pair.tolist())
        after, before = array("i", range(1, n + 1)), array("i", range(-1, n - 1))
        found = np.flatnonzero(pair >= 0)
        heap = np.sort(pair[found] * n + found).tolist()  # sorted, so a heap
        while heap:
            r, at = divmod(heapq.heappop(heap), n)
            if into[at] != r:  # merged with something else since
                continue
            gone, left = after[at], before[at]
            right = after[gone]
            token[at], token[gone], into[at], into[gone], after[at] = r, -1, -1, -1, right
            if right < n:
                before[right] = at
            for a, b in ((left, at), (at, right)):
                if a >= 0 and b < n:
                    into[a] = self.merges.get(token[a] * self.width + token[b], -1)
                    if into[a] >= 0:
                        heapq.heappush(heap, into[a] * n + a)
        ids = np.array(token, np.int64)
        return ids[ids >= 0]

    def learn(self, stretches: list[str]) -> None:
        """Find the ids of new stretches of text, and of the words in them."""
        words, parts = [], {}
        for s in stretches:
            if self.whole_words and s.lstrip(" ").isalpha():
                words.append(s)
            else:
                parts[s] = self.split(s)
        more = {w for p in parts.values() for w in p if w not in self.known}
        words += more.difference(words)
        for word in [w for w in words if len(w) > LONG_WORD]:
            self.known[word] = self.replay_long(word.encode()).astype(np.uint32).tobytes()
        words = [w for w in words if len(w) <= LONG_WORD]
        if words:
            ids, starts = self.replay([w.encode() for w in words])
            data, cuts = ids.astype(np.uint32).tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
            self.known.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        for s, p in parts.items():
            self.known[s] = b"".join(map(self.known.__getitem__, p))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = [self.stretches(t) for t in texts]
        found = set().union(*split)
        if len(self.known) > KEPT_STRETCHES:
            self.known = still_used(self.known, found)
        new = [s for s in found if s not in self.known]
        if new:
            self.learn(new)
        for parts in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def replayer(path: str) -> MergeReplay:
    return MergeReplay(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of every whole text: ``doc_id, ids`` (array of int).

    Null and empty texts have no ids. ``ranks_path`` must be readable on every
    executor. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replayer(ranks_path)
        for batch in batches:
            for first, texts in blocks(batch.column(1), 8_000_000):
                ids = list(model.encode([t.decode() for t in texts]))
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(texts)],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))],
                    names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that token ids stand for: ``doc_id, ids, data``; null ids give empty data."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replayer(ranks_path)
        for batch in batches:
            data = [model.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document, the number of ids and digests of the ids and of the decoded bytes."""
    back = decode(staged(encode(docs, ranks_path), "byte-ids"), ranks_path)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))
