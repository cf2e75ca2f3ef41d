"""Near duplicates by SimHash, found with a self-join of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import keep_rows, release_memory, spread_join, staged, with_row_ids
from accesslens.llm.components import connected_components

BITS = 64
#: For each byte value, its bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Node pairs that are visited at once.
FRONTIER = 400_000
#: Fingerprints that one task of the self-join is meant to hold.
BLOCK = 20_000


def simhash(data: bytes, words: int) -> int:
    """The fingerprint of a text in UTF-8, as an unsigned number.

    A-Z count as lower case, words lie between ASCII white space, and every run
    of ``words`` words counts as often as it occurs (a shorter text: all of it).
    A bit is set if more than half of the runs' hashes have it; without words
    there is none.
    """
    parts = data.lower().split()
    if not parts:
        return 0
    text = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], 42) for a, b in zip([0, *(ends + 1).tolist()], last)], np.uint64)
    spread = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(spread.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_of(words: int):
    """A column function: the signed 64-bit fingerprint of a binary column."""

    @F.pandas_udf("long")
    def run(text: pd.Series) -> pd.Series:
        found = np.array([simhash(bytes(t) if t is not None else b"", words) for t in text], np.uint64)
        release_memory()
        return pd.Series(found.view(np.int64))

    return run


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the least label among them, in place."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return
        x, y = x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def trie_self_join(values: np.ndarray, roots: list[tuple[int, int, int, int, int]], depth: int, lead: int,
                   lead_errors: int, errors: int) -> np.ndarray:
    """Label sorted, distinct fingerprints so that linked ones share a label.

    ``roots`` are pairs of trie nodes at ``depth``, each as the range of its
    fingerprints, with the bits in which the two prefixes differ. Pairs go down
    the trie together: at each bit a pair splits into the pairs of its children,
    those that take different branches have one more differing bit, and a pair
    over the budget (``lead_errors`` within the first ``lead`` bits, ``errors``
    in all) is dropped with everything below it. So is a pair whose fingerprints
    all share one label already. Small pairs are compared directly.
    """
    n = len(values)
    labels = np.arange(n)
    stack = [(depth, np.array(roots, np.int64).reshape(-1, 5).T)]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        change = np.append(0, np.cumsum(labels[1:] != labels[:-1])) if n else labels
        a, aa, b, bb, _ = pairs
        same = (change[a] == change[aa - 1]) & (change[b] == change[bb - 1]) & (labels[a] == labels[b]) & ((aa - a > 1) | (a != b))
        pairs = pairs[:, ~same]
        a, aa, b, bb, _ = pairs
        small = (np.maximum(aa - a, bb - b) <= 4) | (depth == BITS)
        for i in range(4):
            for j in range(4):
                at = small & (a + i < aa) & (b + j < bb)
                x, y = a[at] + i, b[at] + j
                near = np.bitwise_count(values[x] ^ values[y]) <= errors
                join_labels(labels, x[near], y[near])
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum(values >> np.uint64(BITS - 1 - depth) & np.uint64(1))).astype(np.int64)
        count = ones[depth]
        a, aa, b, bb, e = pairs
        am, bm = aa - (count[aa] - count[a]), bb - (count[bb] - count[b])
        itself = (a == b) & (aa == bb)
        children = np.concatenate([
            np.stack([a, am, b, bm, e]), np.stack([am, aa, bm, bb, e]), np.stack([a, am, bm, bb, e + 1]),
            np.stack([am, aa, b, bm, e + 1])[:, ~itself]], axis=1)
        a, aa, b, bb, e = children
        stack.append((depth + 1, children[:, (a < aa) & (b < bb) & (e <= (lead_errors if depth < lead else errors))]))
    return labels


def near_links(fingerprints: DataFrame, errors: int, segments: int = 3) -> DataFrame:
    """Links that connect all fingerprints within ``errors`` bits of each other.

    Takes distinct signed fingerprints in column ``fingerprint``. Of
    ``segments`` segments of the bits, one has at most ``errors // segments``
    differing bits, so the join runs once with each segment in front and prunes
    early. The trie's top is dealt over tasks: a fingerprint goes to the task of
    its own first bits and to those of smaller prefixes within that budget.
    Returns ``a, b``: links within a task become a star, so a group of near
    copies gives as many links as it has members, not as many as pairs.
    """
    total = fingerprints.count()
    width = -(-BITS // segments)
    depth = min(width, max(1, (total // BLOCK).bit_length()))
    budget = errors // segments
    flips = [sum(1 << i for i in c) for k in range(budget + 1) for c in combinations(range(depth), k)]

    def turned(values: np.ndarray, by: int) -> np.ndarray:
        return values << np.uint64(by) | values >> np.uint64(BITS - by) if by else values

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for segment in range(segments):
                prefix = (turned(values, segment * width) >> np.uint64(BITS - depth)).astype(np.int64)
                for flip in flips:
                    at = prefix ^ flip <= prefix
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((segment << depth) + (prefix[at] ^ flip)), pa.array(values[at].view(np.int64))], names=["task", "fingerprint"])

    def join(table: pa.Table) -> pa.Table:
        task = table["task"][0].as_py()
        segment, home = task >> depth, task & ((1 << depth) - 1)
        by = segment * width % BITS
        values = np.sort(turned(table["fingerprint"].to_numpy().view(np.uint64), by))
        prefix = (values >> np.uint64(BITS - depth)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])).tolist()
        nodes = {int(prefix[a]): (a, b) for a, b in zip(starts, [*starts[1:], len(values)])}
        own = nodes.get(home)
        roots = [(*own, *node, (home ^ p).bit_count()) for p, node in nodes.items()] if own else []
        lead = min(width, BITS - segment * width)
        labels = trie_self_join(values, roots, depth, lead, budget, errors)
        values = turned(values, (BITS - by) % BITS).view(np.int64)
        linked = labels != np.arange(len(labels))
        release_memory()
        return pa.table({"a": values[linked], "b": values[labels[linked]]})

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "task long, fingerprint long")
    return dealt.groupBy("task").applyInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 4, errors: int = 4) -> DataFrame:
    """For every document, its SimHash and the group of near duplicates it is in.

    Two documents are linked when their fingerprints differ in at most
    ``errors`` bits, and a group is all that links can reach. Null and empty
    texts have fingerprint 0 and are linked like any other. Returns ``doc_id,
    fingerprint, component_id`` (the smallest id of the group; null ids are
    passed over), a row for each input row. An empty table gives an empty result.
    """
    marked = staged(docs.select("doc_id", simhash_of(words)(F.col("text").cast("binary")).alias("fingerprint")), "simhashes")
    return spread_join(marked, _groups(marked, errors), "fingerprint", "rows").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _groups(marked: DataFrame, errors: int) -> DataFrame:
    """Each fingerprint's component, the smallest ``doc_id`` in it, and the fingerprint's number of rows.

    Components are told apart by ``component``; ids may be null or repeated.
    """
    prints = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("rows")), "simhash-values")
    reached = connected_components(near_links(prints, errors)).withColumnRenamed("node", "fingerprint")
    member = staged(prints.join(reached, "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")), "simhash-groups")
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members"))
    return spread_join(member, least, "component", "members").select("fingerprint", "component", "component_id", "rows")


def drop_near_duplicates(docs: DataFrame, words: int = 4, errors: int = 4) -> DataFrame:
    """One document of each group of near duplicates, columns unchanged.

    The smallest id of a group stays (null if it has no other); among rows that
    share it, the first stored.
    """
    rows, row = with_row_ids(docs, "simhash-input")
    marked = staged(rows.select("doc_id", F.col(row).alias("row"),
                                simhash_of(words)(F.col("text").cast("binary")).alias("fingerprint")), "simhashes")
    keep = (spread_join(marked, _groups(marked, errors), "fingerprint", "rows")
            .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row").alias(row)))
    return keep_rows(rows, row, keep.select(row))
