"""Fill-in-the-middle: move the middle of a text behind its prefix and suffix.

A model trained on such texts learns to fill gaps. All texts of a batch are
rearranged at once: two cuts a text, an array of the differences between how far
neighbouring runs of bytes move, its running sum, and one scatter of all bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Marks in front of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Texts of so many bytes are rearranged at once, and bytes are moved in such steps.
BLOCK, STEP = 4 << 20, 1 << 20
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def heads(data: np.ndarray) -> Iterator[np.ndarray]:
    """Where code points begin, step by step."""
    for a in range(0, len(data), STEP):
        yield a + np.flatnonzero(data[a : a + STEP] & 0xC0 != 0x80)


def points_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many code points begin before each of the given bytes, in ascending order."""
    found, seen = np.zeros(len(at), np.int64), 0
    for a, head in zip(range(0, len(data), STEP), heads(data)):
        i, j = np.searchsorted(at, [a, a + STEP])
        found[i:j] = seen + np.searchsorted(head, at[i:j])
        seen += len(head)
    found[np.searchsorted(at, len(data)):] = seen
    return found


def bytes_of(data: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The byte at which each of the given code points begins, in ascending order."""
    found, seen = np.full(len(points), len(data), np.int64), 0
    for head in heads(data):
        i, j = np.searchsorted(points, [seen, seen + len(head)])
        found[i:j] = head[points[i:j] - seen]
        seen += len(head)
    return found


def marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand, and in which text; ``starts`` also holds the end of the last text."""
    found = [np.array([], np.int64)]
    for a in range(0, len(data), STEP):
        part = data[a : a + STEP + 2]
        found.append(a + np.flatnonzero((part[:-2] == PREFIX[0]) & (part[2:] == PREFIX[2])
                                        & np.isin(part[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])))
    at = np.concatenate(found)
    text = np.searchsorted(starts, at, "right") - 1
    whole = at + 3 <= starts[text + 1]
    return at[whole], text[whole]


def moves(at: np.ndarray, to: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each byte goes if the run that begins at ``at`` goes to ``to``, step by step."""
    change, shift = np.diff(to - at, prepend=0), 0
    for a in range(0, size, STEP):
        b = min(a + STEP, size)
        i, j = np.searchsorted(at, [a, b])
        steps = np.ones(b - a, np.int64)
        steps[0] += a + shift - 1
        np.add.at(steps, at[i:j] - a, change[i:j])
        places = np.cumsum(steps)
        shift = places[-1] - b + 1
        yield slice(a, b), places


def in_rows(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, 1).ravel()


def rearrange(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple:
    """Cut and rearrange all texts: new bytes and starts, forms, code points in all, in prefixes and in middles."""
    points = points_before(data, starts)
    n = np.diff(points)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    plain = (n == 0) | (draws[:, 2] % 100 >= 90)
    plain[marks(data, starts)[1]] = True
    suffix_first = draws[:, 3] % 100 < 20
    begin, end = starts[:-1], starts[1:]
    one, two = bytes_of(data, (points[:-1, None] + cuts).ravel()).reshape(-1, 2).T
    before, after = one - begin, end - two
    new = np.cumsum([0, *(end - begin + 9 * ~plain)])
    start = new[:-1]
    prefix = start + 3 + suffix_first * (after + 3)
    suffix = start + 3 + ~suffix_first * (before + 3)
    middle = start + 9 + before + after
    runs = [np.where(plain, start + a - begin, to) for a, to in ((begin, prefix), (one, middle), (two, suffix))]
    out = np.empty(new[-1], np.uint8)
    for part, places in moves(in_rows(begin, one, two), in_rows(*runs), len(data)):
        out[places] = data[part]
    for mark, at in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        out[(at[~plain, None] + [-3, -2, -1])] = np.frombuffer(mark, np.uint8)
    forms = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    return out, new, forms, n, np.ma.array(cuts[:, 0], mask=plain), np.ma.array(cuts[:, 1] - cuts[:, 0], mask=plain)


def put_back(data: np.ndarray, starts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts before they were rearranged, found by their marks and forms: bytes and starts."""
    at, text = marks(data, starts)
    moved = (np.bincount(text, minlength=len(forms)) == 3) & (forms != PLAIN)
    first, second, third = at[moved[text]].reshape(-1, 3).T
    begin, end = starts[:-1], starts[1:]
    new = np.cumsum([0, *(end - begin - 9 * moved)])
    prefix, middle, suffix = begin.copy(), end.copy(), end.copy()
    before, inside = end - begin, np.zeros(len(forms), np.int64)
    late = forms[moved] == SUFFIX_FIRST
    prefix[moved], suffix[moved] = np.where(late, second, first) + 3, np.where(late, first, second) + 3
    middle[moved] = third + 3
    before[moved] = np.where(late, third, second) - prefix[moved]
    inside[moved] = end[moved] - middle[moved]
    runs = in_rows(new[:-1], new[:-1] + before, new[:-1] + before + inside)
    out = np.empty(new[-1], np.uint8)
    for part, places in moves(runs, in_rows(prefix, middle, suffix), len(out)):
        out[part] = data[places]
    return out, new


def text_blocks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and starts of the texts of a column (null as empty), in blocks of bounded size."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    starts = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK, "right")) - 1)
        yield slice(first, last), data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def as_strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def to_infilling(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Cut every whole text in three and move the middle to the end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``, with lengths
    in code points. Form ``psm`` puts the prefix first, ``spm`` the suffix, each
    part behind its mark. A tenth of all texts, empty texts and texts that
    already hold a mark stay ``plain``; they have no prefix and no middle. The
    cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows are cut alike.
    A null text counts as empty, a null id as an empty one. An empty table gives
    an empty result; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_blocks(batch.column(1)):
                names = batch.column(0)[rows]
                digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in names.to_pylist()]
                draws = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)
                out, new, forms, n, prefix, middle = rearrange(data, starts, draws)
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(n), pa.array(forms.astype(object), pa.string()),
                     *(pa.array(c.data, mask=np.ma.getmaskarray(c)) for c in (prefix, middle)), as_strings(out, new)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INFILLED)


def from_infilling(infilled: DataFrame) -> DataFrame:
    """Rebuild the texts from ``output`` and ``form`` alone, as a further column ``restored``.

    Whatever does not hold the three marks of its form stays as it is.
    """
    schema = infilled.drop("restored").schema.add("restored", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch.column("form").fill_null(PLAIN).to_pylist(), object)
            for rows, data, starts in text_blocks(batch.column("output")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*part.columns, as_strings(*put_back(data, starts, forms[rows]))],
                                                 names=[*batch.schema.names, "restored"])

    return infilled.drop("restored").mapInArrow(run, schema)
