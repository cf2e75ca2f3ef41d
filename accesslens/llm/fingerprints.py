"""Document fingerprints by context-triggered piecewise hashing.

A text is cut where a hash of its last seven bytes says so, and every chunk adds
a short code to its signature. An edit changes the chunks it touches and leaves
the others, so the signatures of two versions are still alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Chunks of a signature, and the smallest block size.
MOST_CHUNKS, LEAST_BLOCK = 64, 3
#: Bytes of a text that are hashed at once.
SEGMENT = 1 << 20
CODES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BYTES = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
STEP = np.uint32(0x9E3779B1)


def rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the seven bytes that end at each position (fewer at the start)."""
    one = BYTES[data]

    def joined(late: np.ndarray, early: np.ndarray, gap: int) -> np.ndarray:
        out = late.copy()
        out[gap:] += early[:-gap] * np.uint32(pow(int(STEP), gap, 2**32))
        return out

    if len(one) < 8:
        return np.array([sum(int(x) * pow(int(STEP), k, 2**32) for k, x in enumerate(one[i::-1])) % 2**32
                         for i in range(len(one))], np.uint32)
    two = joined(one, one, 1)
    three = joined(one, two, 1)
    return joined(three, joined(two, two, 2), 3)


def triggers(data: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which a chunk ends at this block size, and their hashes."""
    ends, hashes = [], []
    for start in range(0, len(data), SEGMENT):
        lead = min(start, 6)
        h = rolling(np.frombuffer(data, np.uint8, min(SEGMENT, len(data) - start) + lead, start - lead))[lead:]
        at = np.flatnonzero(h % np.uint32(block) == block - 1)
        ends.append(at + start + 1)
        hashes.append(h[at])
    return (np.concatenate(ends), np.concatenate(hashes)) if ends else (np.array([], int), np.array([], np.uint32))


def signature(data: bytes, ends: np.ndarray) -> str:
    """Two characters for every chunk; the last one takes whatever is left."""
    cuts = [0, *ends[: MOST_CHUNKS - 1].tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    view = memoryview(data)
    codes = [xxhash.xxh32_intdigest(view[a:b]) & 4095 for a, b in zip(cuts, cuts[1:])]
    return "".join([CODES[c >> 6] + CODES[c & 63] for c in codes])


def fingerprint(data: bytes) -> str:
    """``block:signature:signature at twice the block size`` of a text in UTF-8.

    The block size follows the length and is halved while that leaves fewer than
    half of the chunks that a signature can have. The empty text has empty
    signatures.
    """
    block = LEAST_BLOCK
    while block * MOST_CHUNKS < len(data):
        block *= 2
    ends, hashes = triggers(data, block)
    while block > LEAST_BLOCK and len(ends) < MOST_CHUNKS // 2 - 1:
        block //= 2
        ends, hashes = triggers(data, block)
    double = ends[hashes % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{signature(data, ends)}:{signature(data, double)}"


def edit_likeness(a: str, b: str) -> float:
    """1 less the share of chunks to delete or insert between two signatures.

    The longest common subsequence, which gives that edit distance, is found
    with one bit for each chunk of ``a``.
    """
    x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    if x == y:
        return 1.0
    places: dict[str, int] = {}
    for i, code in enumerate(x):
        places[code] = places.get(code, 0) | 1 << i
    row = full = (1 << len(x)) - 1
    for code in y:
        common = row & places.get(code, 0)
        row = (row + common | row - common) & full
    return 2 * (len(x) - row.bit_count()) / (len(x) + len(y))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1, at a block size they share; else 0."""
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    if m == n:
        return max(edit_likeness(a1, b1), edit_likeness(a2, b2) if a2 and b2 else 0.0)
    if int(m) == 2 * int(n):
        return edit_likeness(a1, b2)
    return edit_likeness(a2, b1) if int(n) == 2 * int(m) else 0.0


@F.pandas_udf(StringType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    """Fingerprints of a binary column (a text cast to binary); null counts as empty."""
    return text.map(lambda t: fingerprint(bytes(t) if t is not None else b""))


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; null where either is null."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype="float64")
