"""Resampling, neighbour search and infilling on small made-up tables, against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from accesslens.llm import infilling, neighbours, resampling

WORDS = "the of Stone river éclair 日本 it's ok, 42 a_b 😀 <S x> < P>".split()


def sentence(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, repeated, with marks of their own, and one of two million characters."""
    r = random.Random(11)
    found = [None, "", " ", "<", "a<P>b", "<M>", "é", "one two", sentence(r, 300_000)]
    found += [sentence(r, r.choice([3, 19, 20, 60])) for _ in range(60)]
    return [(i - 20, t) for i, t in enumerate(found)] + [(None, sentence(r, 30)), (5, found[30]), (25 - 20, found[25])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with those of the results."""
    return spark.createDataFrame([(t, i, 1, "x", 0.5) for i, t in texts],
                                 "text string, doc_id long, Row_id int, rank string, score double").repartition(3)


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words + [a + b" " + b for a, b in zip(words, words[1:])], len(words)


def expected_draw(texts, target):
    def buckets(text):
        return [zlib.crc32(f) % 10_000 for f in features(text)[0]]

    s, t = (Counter(b for text in part for b in buckets(text)) for part in ([x for _, x in texts], target))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for name, text in texts:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1.0) * n_s / ((s[b] + 1.0) * n_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        rows.append((name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    pool = [r for r, (_, text) in zip(rows, texts) if features(text)[1] >= 20]
    drawn = sorted(pool, key=lambda r: (-r[3], r[0] is None, r[0] or 0))[: len(pool) * 25 // 100]
    return rows, drawn


def test_draw_of_documents_like_the_target(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(resampling, "KEPT_RUNS", 50)
    target = ["stone river ok 42", None, "river river stone"]
    rows, drawn = expected_draw(texts, target)
    found = resampling.rank_documents(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(rows)
    placed = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in placed] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.n_features, r.weight, r.score) for r in placed] == drawn


def test_drawn_documents_keep_their_columns(spark, docs, texts):
    target = docs.limit(0)
    left = resampling.resample(docs, target)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == sorted(r[0] or 0 for r in expected_draw(texts, [])[1])
    assert resampling.rank_documents(target, docs).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_COMPARED", 40)
    r = np.random.default_rng(2)
    centres = r.normal(size=(20, 16))
    points = centres[r.integers(0, 20, 1500)] + r.normal(size=(1500, 16)) / 2
    points[200:420] = points[200]  # copies
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)]
    odd = [(2000, None, "b"), (2100, [0.0] * 16, "b"), (2200, [math.nan] * 16, "b"), (2300, [math.inf] + [1.0] * 15, "b"),
           (2400, [None] + [1.0] * 15, "b"), (2500, [], "b"), (2600, [1.0, 2.0], "b"), (None, [1.0] * 16, "b")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string").repartition(2)
    index = neighbours.build_index(table)
    found = neighbours.search(index, index.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for i in range(0, 1500, 20):
        distance = np.sqrt(((points - points[i]) ** 2).sum(1))
        true = [j for j in np.lexsort((np.arange(1500), distance)) if j != i][:10]
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, distance[own.vec_id], rtol=1e-14)
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id))
        hits += len({*true} & {*own.vec_id})
        if 200 <= i < 420:
            assert own.vec_id.tolist() == true
    assert len(found) == 750 and hits >= 0.95 * 750


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<float>")
    index = neighbours.build_index(table)
    assert [(r.query_id, r["rank"], r.vec_id) for r in neighbours.search(index, index.where("vec_id = 0")).collect()] == [(0, 1, 1), (0, 2, 1)]
    empty = neighbours.build_index(table.limit(0))
    assert neighbours.search(empty, empty).count() == 0


def test_infilling_round_trip(docs, texts, monkeypatch):
    found = infilling.from_infilling(infilling.to_infilling(docs)).collect()
    expected = []
    for name, text in texts:
        text, n = text or "", len(text or "")
        digest = hashlib.sha256(f"1:{'' if name is None else name}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected.append((name, n, "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            expected.append((name, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text))
        else:
            expected.append((name, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infilling.from_infilling(infilling.to_infilling(docs.limit(0))).count() == 0


@pytest.mark.parametrize("step", [3, 16])
def test_infilling_in_small_steps(step, monkeypatch):
    monkeypatch.setattr(infilling, "STEP", step)
    r = random.Random(step)
    texts = ["".join(r.choice("a<é日😀P>") for _ in range(r.randrange(30))).encode() for _ in range(50)]
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    out, new, forms, *_ = infilling.rearrange(data, starts, np.array([[r.getrandbits(32) for _ in range(4)] for _ in texts]))
    back, ends = infilling.put_back(out, new, forms)
    assert [back[a:b].tobytes() for a, b in zip(ends, ends[1:])] == texts and len(out) > len(data)
