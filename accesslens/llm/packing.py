"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import heapq
import os
import re
import string
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import release_memory

#: Ids of the words met last are kept, up to about so many words in each Python worker.
KEPT_WORDS = 300_000
#: So many new words are encoded at once: the tokenizer holds many times their size meanwhile.
LEARNED_WORDS = 10_000
#: Small Latin letters, and ASCII punctuation, in a regular expression. A run of
#: punctuation behind a word is a token sequence of its own.
LETTERS, MARKS = "a-zªµºß-öø-ÿ", re.escape(string.punctuation)
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def still_used(known: dict, now: set) -> dict:
    """What is worth keeping of a full cache: the entries that are needed right now."""
    return {w: known[w] for w in now if w in known}


class WordTokenizer:
    """Token ids of texts under a BPE model that never merges across white space.

    Texts are handled as columns: each different word of a block is looked up
    once, and encoded if it is new. Ids come as the bytes of little-endian
    unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # their names in a text are plain text
        self.letters = Tokenizer(self.model.model)  # for words of lower-case letters, which need no other preparation
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.model.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def learn(self, words: pa.Array) -> None:
        """Encode new words: those of small Latin letters in one go, others one by one."""
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        letters, others = (words.filter(p).view(pa.large_binary()) for p in (plain, pc.invert(plain)))
        ids = np.array(self.letters.encode_batch_fast([b" ".join(letters.to_pylist()).decode()], add_special_tokens=False)[0].ids, "<u4")
        cuts = (np.flatnonzero(self.ends[ids]) + 1) * 4 if len(ids) else np.array([], int)  # a word's last token says that it is the last
        if len(cuts) != len(letters):
            raise ValueError("a word has no last token, or several")
        data, cuts = ids.tobytes(), [0, *cuts.tolist()]
        found = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        texts = [w.decode("utf-8", "replace") for w in others.to_pylist()]
        found += [np.array(e.ids, "<u4").tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, letters.view(pa.large_string()), others.view(pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(found, pa.large_binary())])

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of different words, in their order."""
        if len(self.known) > KEPT_WORDS:
            used = pc.is_in(self.known, value_set=words)
            self.known, self.ids = self.known.filter(used), self.ids.filter(used)
        place, before = pc.index_in(words, value_set=self.known), len(self.known)
        new = words.filter(place.is_null())
        for i in range(0, len(new), LEARNED_WORDS):
            self.learn(new[i : i + LEARNED_WORDS])
        if len(new):
            late = pc.index_in(new, value_set=self.known[before:])
            place = pc.replace_with_mask(place, place.is_null(), pc.add(late, pa.scalar(before, pa.int32())))
        return self.ids.take(place)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text.

        Latin letters, with or without punctuation behind them, are looked up in
        lower case and apart from the punctuation; other words as they are.
        """
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words = split.values.dictionary_encode()
        parts = pc.extract_regex(words.dictionary, f"^(?P<letters>[A-ZÀ-ÖØ-Þ{LETTERS}]+)(?P<marks>[{MARKS}]*)$")
        letters, marks = (pc.struct_field(parts, n) for n in ("letters", "marks"))
        both = pa.concat_arrays([pc.coalesce(pc.utf8_lower(letters), words.dictionary), marks.fill_null("")]).dictionary_encode()
        ids = self.look_up(both.dictionary).take(both.indices)
        nothing = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(ids[: len(parts)], ids[len(parts) :], nothing)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), nothing).to_pylist()


@lru_cache(1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def blocks(values: pa.Array, most: int = 2_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column as UTF-8 (null as empty), in blocks of about ``most`` bytes."""
    start, block, size = 0, [], 0
    for i, text in enumerate(values.cast(pa.large_binary())):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= most:
            yield start, block
            start, block, size = i + 1, [], 0
    if block:
        yield start, block


def differencing(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp: the window of each length, and the fullest window's sum.

    Every length starts as a partial partition: itself in one window, the others
    empty. The two partitions with the largest imbalance are merged again and
    again, the fullest windows of one with the emptiest of the other.
    """
    sums: list = [np.array([x]) for x in lengths]
    held: list = [np.array([i]) for i in range(len(lengths))]  # the tree node in each window that isn't empty
    parents = list(range(len(lengths)))
    heap = [(-int(x), i) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        x, y, p, q = sums[a], sums[b], held[a], held[b]  # fullest first
        both = len(x) + len(y) - windows
        if both > 0:
            y, q = y[::-1], q[::-1]
            new = np.arange(len(parents), len(parents) + both)
            parents.extend(new.tolist())
            for i, m, n in zip(new.tolist(), p[-both:].tolist(), q[:both].tolist()):
                parents[m] = parents[n] = i
            total = np.concatenate([x[:-both], x[-both:] + y[:both], y[both:]])
            nodes = np.concatenate([p[:-both], new, q[both:]])
        else:
            total, nodes = np.concatenate([x, y]), np.concatenate([p, q])
        order = np.argsort(-total, kind="stable")
        sums[a], held[a], sums[b], held[b] = total[order], nodes[order], None, None
        least = int(total.min()) if len(total) == windows else 0
        heapq.heappush(heap, (least - int(total.max()), a))
    last = heap[0][1]
    window = np.full(len(parents), -1)
    window[held[last]] = np.arange(len(held[last]))
    for i in range(len(parents) - 1, -1, -1):  # parents have higher numbers
        if window[i] < 0:
            window[i] = window[parents[i]]
    return window[: len(lengths)], int(sums[last][0])


def balance(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal items over near-equal windows of at most ``capacity``: (item, start, length) by window.

    If the fullest window is over ``capacity``, there is one more window. What is
    too much even then is cut off the longest item of its window and goes where
    it fits best, so most items stay whole and few windows have much padding.
    """
    least = max(1, -(-int(lengths.sum()) // capacity))
    for windows in (least, least + 1):
        window, fullest = differencing(lengths, windows)
        if fullest <= capacity:
            break
    dealt: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    room, ends = [capacity] * windows, []
    for i in np.argsort(lengths, kind="stable").tolist():  # so a window's longest item comes last
        w, n = int(window[i]), int(lengths[i])
        fits = min(n, room[w])
        if fits:
            dealt[w].append((i, 0, fits))
            room[w] -= fits
        if fits < n:
            ends.append((n - fits, i, fits))
    free = sorted((r, w) for w, r in enumerate(room) if r)
    for n, i, start in sorted(ends, reverse=True):
        while n:
            r, w = free.pop(min(bisect_left(free, (n, 0)), len(free) - 1))
            fits = min(n, r)
            dealt[w].append((i, start, fits))
            start, n = start + fits, n - fits
            if r > fits:
                insort(free, (r - fits, w))
    return [d for d in dealt if d]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, group: int = 512) -> DataFrame:
    """Deal the token ids of all documents over sequences of at most ``capacity``.

    Takes ``doc_id, text``; a null or empty text has only ``end_id``. Full
    windows of a document are sequences of their own. What is left of ``group``
    documents that are stored together is balanced over near-equal windows; few
    of these ends are cut, most of them once. Returns a row per piece: ``doc_id,
    start, length, ids, doc_tokens, sequence_id, offset``; the pieces of a
    sequence, by ``offset``, are its tokens. ``ids`` holds little-endian unsigned
    32-bit numbers. Repeated ids and rows are documents like any other. An empty
    table gives no pieces.

    Each task packs the documents that it reads, so nothing is shuffled. Sequences
    depend on the order of the rows: read them from a stored table.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        number = count(TaskContext.get().partitionId() << 33)
        rest: list[tuple[int | None, int, bytes, int]] = []  # document, start, ids, its tokens

        def sequences() -> Iterator[tuple]:
            for window in balance(np.array([len(r[2]) // 4 for r in rest]), capacity) if rest else []:
                sequence, offset = next(number), 0
                for i, a, n in window:
                    name, start, ids, total = rest[i]
                    yield name, start + a, n, ids[4 * a : 4 * (a + n)], total, sequence, offset
                    offset += n
            rest.clear()

        for batch in batches:
            for first, texts in blocks(batch.column(1), 4_000_000):
                rows: list[tuple] = []
                for name, ids in zip(batch.column(0)[first : first + len(texts)].to_pylist(), encoder.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    full = n - n % capacity
                    rows += [(name, a, capacity, ids[4 * a : 4 * (a + capacity)], n, next(number), 0) for a in range(0, full, capacity)]
                    if full < n:
                        rest.append((name, full, ids[4 * full :], n))
                    if len(rest) == group:
                        rows += sequences()
                if rows:
                    yield piece_rows(rows)
            release_memory()
        if rest:
            yield piece_rows(list(sequences()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def piece_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))],
                                      names=[c.split()[0] for c in PIECES.split(", ")])
