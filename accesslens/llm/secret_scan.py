"""Secrets in texts: fixed patterns, and a small convolutional network for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from accesslens.llm.common import free_name, release_memory, staged, with_row_ids
from accesslens.llm.packing import blocks

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Words without which no assignment can match.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: A candidate for the network: at least so many characters that secrets are made of.
LEAST = 16
SECRET_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
IN_SECRET = bytes(120 if c in SECRET_BYTES else 32 for c in range(256))
IN_HEX = bytes(120 if c in b"0123456789abcdef" else 32 for c in range(256))
RUN = re.compile(b"x{%d,}" % LEAST)
#: So many generated examples of each kind are added to each part of a corpus before the network learns.
GENERATED = 1000
#: Different views that one task learns from at a time; a larger corpus has more parts.
PART_VIEWS = 8000
#: So often the networks of all parts are averaged, each time after so many passes over each part.
ROUNDS, PASSES = 4, 3
#: Outputs are counted in steps of one part in so many.
STEPS = 1000
#: Ordinary words, of which generated names, paths and numbers are made.
ORDINARY = """the and with from this that have which there their about would other after first people water little number
part sound place year live back give most very good man think say great where help through much before line right mean old
any same tell boy follow came want show also around form three small set put end does another well large must big even such
because turn here why ask went men read need land different home move try kind hand picture again change off play spell air
animal house point page letter mother answer found study still learn should america world international information
university government development responsibility characteristics communication environmental administration index html
www com org net http image file download article category version update mail example
der die und nicht eine einer schen lich lichkeit keit heit ung ungen schaft wissenschaft gesellschaft geschichte verein zeit
sprache schule recht arbeit versicherung entwicklung verantwortung zwischen deutsch pflicht berg aus auch durch nach ver be ge
les des une pour dans avec sur elle nous plus gouvernement nationale quelque aujourd ment tion aux eux que los las para como
pero desde entre cuando tambien ciudad gobierno desarrollo mente cion dad""".split()
#: Up to so many spans go to the texts; beyond that texts and spans are shuffled together.
SENT_SPANS = 500_000
#: What the network sees at once: characters before a part of a candidate, of it, and after it.
BEFORE, WITHIN, AFTER = 16, 32, 8
WINDOW = BEFORE + WITHIN + AFTER
SCANNED = "found array<struct<kind:int,start:int,end:int>>, candidates array<struct<start:int,end:int,views:array<string>,known:boolean>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match of the fixed patterns, by start and kind."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(2, *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def view(text: str, start: int, end: int) -> str:
    """At most ``WITHIN`` characters with their surroundings, each part filled up with spaces to its width."""
    return (text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : min(end, start + WITHIN)].ljust(WITHIN)
            + text[end : end + AFTER].ljust(AFTER))


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Parts of at most ``WITHIN`` characters that cover a candidate; each shares half with the next, or more."""
    last = max(start, end - WITHIN)
    return [(a, min(end, a + WITHIN)) for a in [*range(start, last, WITHIN // 2), last]]


def scan(data: bytes) -> tuple[list[tuple], list[tuple]]:
    """The pattern spans of a text in UTF-8, and the candidates for the network."""
    low = data.lower()
    runs = [m.span() for m in RUN.finditer(data.translate(IN_SECRET))]
    if not runs and not any(n in low for n in NAMES) and b"AKIA" not in data and b"x" * 32 not in data.translate(IN_HEX):
        return [], []
    text = data.decode()
    spans, candidates = pattern_spans(text), []
    at = done = 0
    for a, b in runs:  # from bytes to code points
        at, done = at + len(data[done:a].decode()), a
        start, end = at, at + b - a
        parts, touching = windows(start, end), [(s, e) for _, s, e in spans if s < end and start < e]
        if touching:  # what lies beside the match is no example of a secret
            parts = [(a, b) for a, b in parts if any(min(b, e) - max(a, s) >= min(LEAST, e - s) for s, e in touching)]
        candidates.append((start, end, [view(text, *p) for p in parts], bool(touching)))
    return spans, candidates


def scan_texts(text: DataFrame) -> DataFrame:
    """Pattern spans and candidates of every text, after the first column of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                spans, candidates = zip(*map(scan, texts))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first : first + len(texts)],
                    pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans],
                             pa.list_(pa.struct([(k, pa.int32()) for k in ("kind", "start", "end")]))),
                    pa.array([[dict(zip(("start", "end", "views", "known"), c)) for c in x] for x in candidates],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("views", pa.list_(pa.string())), ("known", pa.bool_())])))],
                    names=[batch.schema.names[0], "found", "candidates"])
            release_memory()

    name, kind = text.dtypes[0]
    return text.mapInArrow(run, f"`{name}` {kind}, {SCANNED}")


class SecretNetwork:
    """Characters to vectors, one convolution, the maximum over places, one output."""

    WIDTH, DEPTH, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.parts = [r.normal(0, 0.5, (97, self.DEPTH)), r.normal(0, 0.2, (self.WIDTH * self.DEPTH, self.FILTERS)),
                      np.zeros(self.FILTERS), r.normal(0, 0.2, self.FILTERS), np.zeros(1)]
        self.slope, self.shift, self.limit = 1.0, 0.0, 2.0
        self.mean, self.square, self.step = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts], 0.0

    @staticmethod
    def codes(views: list[str]) -> np.ndarray:
        """Printable ASCII as 0 to 94, anything else as 96."""
        points = np.frombuffer("".join(views).encode("utf-32-le"), "<u4").reshape(-1, WINDOW)
        return np.where((points >= 32) & (points < 127), points - 32, 96).astype(np.uint8)

    def state(self) -> np.ndarray:
        """All that changes while the network is fitted, as one vector."""
        return np.concatenate([*(p.ravel() for p in self.parts + self.mean + self.square), [self.step]])

    def resume(self, state: np.ndarray) -> None:
        """Take over a vector of ``state``."""
        arrays = self.parts + self.mean + self.square
        for array, values in zip(arrays, np.split(state[:-1], np.cumsum([a.size for a in arrays])[:-1])):
            array[...] = values.reshape(array.shape)
        self.step = float(state[-1])

    def forward(self, codes: np.ndarray) -> tuple:
        embed, kernel, offset, out, bias = self.parts
        places = np.lib.stride_tricks.sliding_window_view(codes, self.WIDTH, axis=1)
        seen = embed[places].reshape(*places.shape[:2], -1)
        hidden = seen @ kernel + offset
        top = hidden.argmax(1)
        best = np.maximum(np.take_along_axis(hidden, top[:, None], 1)[:, 0], 0)
        return places, seen, top, best, best @ out + bias[0]

    def logits(self, views: list[str]) -> np.ndarray:
        return self.outputs(self.codes(views))

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(codes[i : i + 512])[-1] for i in range(0, len(codes), 512)] or [np.array([])])

    def fit(self, codes: np.ndarray, secret: np.ndarray, passes: int = ROUNDS * PASSES, seed: int | list[int] = 6) -> None:
        """Gradient descent with Adam on the log loss, both classes weighted alike."""
        r = np.random.default_rng(seed)
        weight = np.where(secret, 0.5 / secret.mean(), 0.5 / (1 - secret.mean()))
        for _ in range(passes):
            for rows in np.array_split(r.permutation(len(codes)), max(1, len(codes) // 64)):
                places, seen, top, best, total = self.forward(codes[rows])
                error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - secret[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.parts[3] * (best > 0)  # to the place of each filter's maximum
                at = np.arange(len(rows))[:, None]
                chosen = seen[at, top]
                to_input = (back[:, :, None] * self.parts[1].T).reshape(*back.shape, self.WIDTH, self.DEPTH)
                embed = np.zeros_like(self.parts[0])
                np.add.at(embed, places[at, top], to_input)
                slopes = [embed, np.einsum("bf,bfk->kf", back, chosen), back.sum(0), error @ best, np.array([error.sum()])]
                self.step += 1
                for p, g, m, s in zip(self.parts, slopes, self.mean, self.square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.005 * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)

    def calibrate(self, views: list[str], secret: np.ndarray, recall: float) -> None:
        """Turn outputs into probabilities, and set the highest limit that keeps ``recall``."""
        self.settle(self.logits(views), secret, np.ones(len(views), int), recall)

    def settle(self, total: np.ndarray, secret: np.ndarray, times: np.ndarray, recall: float) -> None:
        """Calibrate by outputs, each of which was seen so many ``times``."""
        share = times / times.sum()
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(self.slope * total + self.shift, -30, 30))) - secret) * share
            self.slope = max(0.01, self.slope - 0.05 * float((error * total).sum()))
            self.shift -= 0.05 * float(error.sum())
        order = np.argsort(total[secret], kind="stable")
        seen = np.cumsum(times[secret][order])
        lowest = np.searchsorted(seen, int((seen[-1] - 1) * (1 - recall)), side="right")
        self.limit = float(self.probability(total[secret][order[lowest]]))

    def probability(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.shift, -30, 30)))

    def accepts(self, views: list[str]) -> np.ndarray:
        return self.probability(self.logits(views)) >= self.limit

    def accepts_any(self, candidates: list[list[str]]) -> list[bool]:
        """Whether the likeliest view of each candidate is accepted."""
        said = self.accepts([v for views in candidates for v in views])
        ends = np.cumsum([0, *map(len, candidates)]).tolist()
        return [bool(said[a:b].any()) for a, b in zip(ends, ends[1:])]


def varied(views: list[str], others: list[str], r: np.random.Generator) -> list[str]:
    """The same findings in other surroundings and, for half of them, another alphabet.

    The network then can't rely on the words before a secret, on hexadecimal digits,
    or on digits at all.
    """
    alphabets = [[chr(c) for c in SECRET_BYTES[a:b]] for a, b in ((0, 62), (0, 52), (26, 52))]
    out = []
    for v in views:
        around, value = others[r.integers(len(others))], v[BEFORE:-AFTER]
        if r.random() < 0.5:
            letters = alphabets[r.integers(len(alphabets))]
            value = "".join(letters[r.integers(len(letters))] if c.isalnum() else c for c in value)
        out.append(around[:BEFORE] + value + around[-AFTER:])
    return out


def generated(n: int, secrets: bool, r: np.random.Generator) -> list[str]:
    """Views of random keys, or of ordinary long names, paths, numbers and rules."""
    word = lambda: ORDINARY[r.integers(len(ORDINARY))]
    letters = [chr(c) for c in SECRET_BYTES[:62]]
    out = []
    while len(out) < n:
        if secrets:
            value = "".join(letters[i] for i in r.integers(0, 62, r.integers(LEAST, 65)))
        elif (kind := r.random()) < 0.7:
            joint, value = ["", "-", "_", ".", "/", "="][r.integers(6)], word()
            while len(value) < LEAST or r.random() < 0.5:
                value += joint + (word() if r.random() < 0.85 else str(r.integers(3000)))
            value = [value, value.upper(), value.title()][r.choice(3, p=[0.7, 0.1, 0.2])]
        elif kind < 0.85:
            value = "".join(map(str, r.integers(0, 10, r.integers(LEAST, 33))))
        else:
            value = "-_=.+/"[r.integers(6)] * int(r.integers(LEAST, 65))
        before, after = (" ".join(word() for _ in range(r.integers(6))) for _ in range(2))
        text, start = f"{before} {value} {after}", len(before) + 1
        out += [view(text, *p) for p in windows(start, start + len(value))]
    return out[:n]


def divided(views: list[str], secret: np.ndarray, r: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and kinds of three quarters of the findings, to fit a network, and of the rest, to calibrate it.

    Either part also holds its secrets in varied form, so a recall is kept for those too.
    """
    late, out = r.random(len(views)) < 0.25, []
    for part in (~late, late):
        mine, others = ([v for v, p in zip(views, part & kind) if p] for kind in (secret, ~secret))
        out.append((SecretNetwork.codes([*mine, *varied(mine, others, r), *others]), np.arange(2 * len(mine) + len(others)) < 2 * len(mine)))
    return out


def learn(views: list[str], secret: np.ndarray, recall: float = 0.98) -> SecretNetwork:
    """Fit and calibrate a network on findings that fit into memory, some of either kind."""
    network = SecretNetwork()
    (codes, kinds), (late, late_kinds) = divided(views, secret, np.random.default_rng(4))
    network.fit(codes, kinds)
    network.settle(network.outputs(late), late_kinds, np.ones(len(late), int), recall)
    return network


def learning_parts(scanned: DataFrame, first: SecretNetwork, size: int = PART_VIEWS) -> DataFrame:
    """Every different view of all candidates, as examples in parts of about ``size`` views.

    A row is a part: its number, codes and kinds to fit a network, and those to
    calibrate it. Generated examples join each part, so a small or clean corpus
    will do. Candidates that no pattern found may still be secrets. Those that
    ``first`` accepts are left out, or they would be learned as harmless.
    """
    seen = staged(scanned.select(F.explode("candidates").alias("c")).select(F.explode("c.views").alias("view"), "c.known").distinct(), "secret-views")

    def run(found: pa.Table) -> pa.Table:
        part, rows = found["part"][0].as_py(), sorted(zip(found["view"].to_pylist(), found["known"].to_pylist()))
        r = np.random.default_rng([3, part])
        others = [v for v, known in rows if not known]
        secrets = [v for v, known in rows if known] + generated(GENERATED, True, r)
        others = [v for v, s in zip(others, first.accepts(others)) if not s] + generated(GENERATED, False, r)
        both = divided(secrets + others, np.arange(len(secrets) + len(others)) < len(secrets), r)
        release_memory()
        return pa.table({"part": pa.array([part], pa.int64())} | {
            n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(("codes", "kinds", "late", "late_kinds"), (x for pair in both for x in pair))})

    part = F.pmod(F.xxhash64("view"), F.lit(seen.count() // size + 1)).alias("part")
    parts = seen.select(part, "view", "known").groupBy("part")  # each has about `size` views
    return staged(parts.applyInArrow(run, "part long, codes binary, kinds binary, late binary, late_kinds binary"), "secret-examples")


def examples_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, codes and kinds of each part."""
    for batch in batches:
        for part, codes, kinds in zip(*(c.to_pylist() for c in batch.columns)):
            yield part, np.frombuffer(codes, np.uint8).reshape(-1, WINDOW), np.frombuffer(kinds, bool)


def train(scanned: DataFrame, recall: float = 0.98, size: int = PART_VIEWS) -> SecretNetwork:
    """Learn from all candidates: what the patterns found (secrets) and what they left (others).

    In each round every part of the corpus trains the network further by itself,
    and the mean of the outcomes is the next network. What a part adds to the
    mean is rounded to whole numbers, so the order of adding makes no difference.
    The limit follows from the outputs for all examples that are kept for it.
    """
    r = np.random.default_rng(3)
    keys, plain = generated(GENERATED, True, r), generated(GENERATED, False, r)
    first, network = learn(keys + plain, np.arange(2 * GENERATED) < GENERATED, recall), SecretNetwork()
    parts = learning_parts(scanned, first, size)
    count, unit = parts.count(), 2.0**48
    if not count:
        return first

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = network.state()
        for part, codes, kinds in examples_in(batches):
            network.resume(start)
            network.fit(codes, kinds, PASSES, [turn, part])
            state = np.rint(network.state() / count * unit).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(state)), "value": state})
        release_memory()

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, kinds in examples_in(batches):
            steps = np.floor(np.clip(network.outputs(codes), -100, 100) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"step": steps, "secret": pa.array(kinds)})
        release_memory()

    for turn in range(ROUNDS):
        added = (parts.select("part", "codes", "kinds").mapInArrow(further, "place long, value long")
                 .groupBy("place").agg(F.sum("value").alias("value")).toPandas())  # a row per number in the network
        state = np.zeros(len(added))
        state[added["place"]] = added["value"] / unit
        network.resume(state)
    seen = (parts.select("part", "late", "late_kinds").mapInArrow(outputs, "step long, secret boolean")
            .groupBy("step", "secret").count().orderBy("step", "secret").toPandas())  # a row per step and kind
    network.settle(seen["step"].to_numpy() / STEPS, seen["secret"].to_numpy(bool), seen["count"].to_numpy(), recall)
    return network


def accepted_by(network: SecretNetwork) -> Column:
    """For each candidate that no pattern found, whether the network takes it for a secret."""

    def run(views: pd.Series) -> pd.Series:
        flat = [v for row in views for v in row]
        said = network.accepts_any(flat)
        ends = np.cumsum([0, *map(len, views)]).tolist()
        release_memory()
        return pd.Series([said[a:b] for a, b in zip(ends, ends[1:])])

    run.__annotations__ = {"views": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, ArrayType(BooleanType()))(F.expr("transform(candidates, c -> if(c.known, array(), c.views))"))


def judged_spans(scanned: DataFrame, recall: float) -> DataFrame:
    """Add column ``spans`` to a scanned table: the pattern spans and what the network adds."""
    judged = scanned.withColumn("said", accepted_by(train(scanned, recall)))
    added = F.expr("""transform(filter(arrays_zip(candidates, said), x -> x.said and not x.candidates.known),
                      x -> struct(3 as kind, x.candidates.start as start, x.candidates.end as end))""")
    by_start = "(a, b) -> case when a.start != b.start then a.start - b.start else a.kind - b.kind end"
    return judged.withColumn("all", F.concat("found", added)).withColumn("spans", F.expr(f"array_sort(all, {by_start})"))


def secret_spans(texts: DataFrame, recall: float = 0.98) -> DataFrame:
    """All secrets of every text: the first column of ``texts`` (an id) and ``spans``.

    ``texts`` has an id and the text, null as empty. ``spans`` holds (kind, start,
    end) with the kind's number in ``KINDS``, in code points with the end left
    out, by start and kind. Pattern matches are always in it; the network adds
    candidates that no pattern touches. Repeated rows stay repeated; an empty
    table gives an empty result.
    """
    scanned = staged(scan_texts(texts), "secret-candidates")
    return judged_spans(scanned, recall).select(texts.columns[0], "spans")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def span_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of matches of each pattern and where all secrets are."""
    spans = secret_spans(docs.select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    counts = [F.expr(f"size(filter(spans, s -> s.kind = {k}))").cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return spans.select("doc_id", *counts, F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def _blank(text: str, spans: list) -> str:
    out, at = [], 0
    for s in spans:
        if s["end"] > at:
            out += [text[at : max(at, s["start"])], "" if s["start"] < at else "[secret]"]
            at = s["end"]
    return "".join(out) + text[at:]


@F.pandas_udf(StringType())
def without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with each span (or overlapping spans) replaced by ``[secret]``; null stays null."""
    return pd.Series([t if t is None or s is None or not len(s) else _blank(t, s) for t, s in zip(text, spans)], dtype=object)


def blank_secrets(docs: DataFrame, recall: float = 0.98) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[secret]``.

    All rows and columns stay; ``n_chars``, if there, follows the new text.
    """
    rows, row = with_row_ids(docs, "secret-input")
    found = free_name(rows.columns, "secret_spans")
    spans = staged(secret_spans(rows.select(row, "text"), recall).where(F.size("spans") > 0), "secret-spans")
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= SENT_SPANS
    joined = rows.join(F.broadcast(spans.withColumnRenamed("spans", found)) if few else spans.withColumnRenamed("spans", found), row, "left")
    touched = F.when(F.col(found).isNotNull(), F.col("text"))  # only these texts go to Python
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(without_spans(touched, found))
    new = {"text": text} | ({"n_chars": F.when(F.col(found).isNull(), F.col("n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {})
    return joined.withColumns(new).select(docs.columns)
