"""The corpus operations on small made-up tables, against plain restatements of their rules."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from accesslens.llm import (byte_bpe, chat_format, exact_dedup, fingerprints, packing, secret_scan, simhash, substrings,
                            toxicity, url_filters)
from accesslens.llm.common import read_documents
from accesslens.llm.queries import packed_sequences, vocabulary

WORDS = "the of stone river idea Éclair naïve 日本 it's ok, end. 42 a_b x".split()


def sentence(r, n):
    return " ".join(r.choice(WORDS) + r.choice(["", "", str(r.randrange(50))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: odd ones, copies, near copies and a shared passage."""
    r = random.Random(5)
    shared = sentence(r, 60)
    found = [None, "", " ", "a", "a  b\t\nc", "a b c", "\x1c x \x85y", "same " * 300, sentence(r, 3000)]
    found += [sentence(r, 200) for _ in range(10)]
    found += [found[-1]] * 3 + [found[-2] + " more", sentence(r, 50) + " " + shared, shared + "\n" + sentence(r, 80)]
    found += ["Odd*** (marks) don't, dogs' !? Naïve### ÉCOLE'S. <|endoftext|> x'. ---"]
    return list(enumerate(found)) + [(None, "a"), (3, "a")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with those that the operations use inside."""
    return spark.createDataFrame([(i, t, 1, 2, len(t or "")) for i, t in texts],
                                 "doc_id long, text string, row_id int, Hot int, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null and not (doc_id = 3 and n_chars = 1 and row_id = 2)").dropDuplicates(["doc_id"])


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_exact_groups(docs, texts):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts]
    size = Counter(normal)
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(sha(t) for t in size)
    for r in rows:
        same = [i for (i, _), t in zip(texts, normal) if sha(t) == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == min(i for i in same if i is not None)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(size)


def test_byte_ids_match_the_public_encoder(docs, texts):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    expected = sorted((public.encode_ordinary(t or ""), (t or "").encode()) for _, t in texts)
    assert sorted((r.ids, bytes(r.data)) for r in found) == expected


def test_byte_ids_of_long_runs():
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(6)
    texts = ["=" * 300_001, "a " + "ha" * 20_000, "".join(r.choice("acgt") for _ in range(50_000)), "日本語" * 3000, " " * 5000 + "x",
             "".join(r.choice("=-*") for _ in range(9000))]
    for text, ids in zip(texts, byte_bpe.MergeReplay(ranks).encode(texts)):
        assert ids.tolist() == public.encode_ordinary(text)


def test_fingerprints_of_versions():
    r = random.Random(1)
    a, b = (sentence(r, 900).encode() for _ in range(2))
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(a), mark(bytes(a))) == 1
    assert fingerprints.likeness(mark(a), mark(a[: len(a) // 2] + b[: len(a) // 2])) > 0.3
    assert fingerprints.likeness(mark(a), mark(b)) < 0.2
    assert mark(b"") == "3::"


def test_repeated_passages(docs, texts):
    split = [(t or "").encode().split() for _, t in texts]
    windows = Counter(b" ".join(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for w in split:
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if windows[b" ".join(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected.append((len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    found = substrings.drop_repeated_passages(docs).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)


def test_packing_holds_every_id_once(unique):
    path = vocabulary("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    pieces = packing.pack(unique, path, capacity=256, group=50).toPandas()
    for row in unique.collect():
        ids = np.array(model.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in pieces[pieces.doc_id == row.doc_id].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens, bytes(p.ids)) == (at, len(ids), ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == list(s.length.cumsum() - s.length) and s.length.sum() <= 256


def test_packing_checksums(unique, tmp_path):
    unique.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.start): r.ids_crc32 for r in packed_sequences(unique.sparkSession, str(tmp_path)).collect()}
    pieces = packing.pack(read_documents(unique.sparkSession, str(tmp_path)), vocabulary("word_bpe_49k.json")).collect()
    assert found == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_packing_keeps_documents_together():
    r = np.random.default_rng(3)
    for lengths in (r.integers(1, 2048, 512), np.minimum(r.lognormal(6.3, 0.9, 512).astype(int) + 1, 2047), np.full(512, 1100), np.array([5])):
        windows = packing.balance(lengths, 2048)
        assert max(sum(n for _, _, n in w) for w in windows) <= 2048
        assert len(windows) <= -(-lengths.sum() // 2048) + 1
        pieces = sorted(p for w in windows for p in w)
        held = {i: [(a, n) for j, a, n in pieces if j == i] for i in range(len(lengths))}
        for i, parts in held.items():
            assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(n for _, n in parts) == lengths[i]
        if lengths[0] != 1100:  # of which only one fits in a window
            assert np.mean([len(parts) <= 2 for parts in held.values()]) > 0.97


def test_simhash_groups(unique):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({i: i + 32 for i in range(65, 91)}))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    mark = {r.doc_id: plain(r.text or "") for r in unique.collect()}
    group = {i: i for i in mark}
    for _ in mark:
        group = {i: min(group[j] for j in mark if (mark[i] ^ mark[j]).bit_count() <= 4) for i in mark}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(unique).collect()}
    assert found == {i: (f"{mark[i]:016x}", group[i]) for i in mark}
    assert simhash.drop_near_duplicates(unique).count() == len(set(group.values()))


def test_near_duplicates_with_null_and_repeated_ids(spark, docs):
    r = random.Random(8)
    a, b, c, d = (" ".join(str(r.random()) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, d), (2, d), (None, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (1, c), (1, d)])
    groups = {x.fingerprint for x in simhash.near_duplicate_groups(docs, errors=0).collect()}
    assert simhash.drop_near_duplicates(docs, errors=0).count() == len(groups)


def test_restoring_disguised_words():
    counts = np.full((27, 27, 27), 0.01)
    for word in ["stupid", "the", "idea", "hello"] * 50:
        s = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(s, s[1:], s[2:]):
            counts[a, b, c] += 1
    model = toxicity.character_model(counts)
    for written, meant in (("5tup1d", "stupid"), ("s.t.u.p.i.d", "stupid"), ("stuuuupid", "stupid"), ("h3llo", "hello"), ("the!!", "the"),
                           ("stuupid", "stupid"), ("sttupidd!", "stupid"), ("$7", ""), ("455", "")):
        assert toxicity.plain_word(written, model) == meant
    for written, meant in (("stuupid", "stupid"), ("hello", "hello"), ("ass", "ass"), ("a$$", "ass"), ("(@$$!)", "ass")):
        assert meant in toxicity.plain_words(written, model)


def test_learning_toxicity_takes_little_memory():
    """Made-up features of many long documents; all are learned from in one process."""
    r = np.random.default_rng(1)
    rows = [np.unique(r.integers(0, toxicity.FEATURES, 2000)).astype(np.int32) for _ in range(2000)]
    toxic = np.arange(2000) % 3 == 0
    rows = [np.union1d(f, [7]).astype(np.int32) if t else f[f != 7] for f, t in zip(rows, toxic)]
    tracemalloc.start()
    weights, _ = toxicity.fit(rows, toxic, 0.3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.argmax() == 7 and peak < 80e6


def test_toxicity_on_held_out_rows(spark):
    """Made-up insults mark the toxic documents; some write them in disguise."""
    r = random.Random(2)
    rows = [(i, sentence(r, 30) + (r.choice([" blorfhead ", " bl0rfhead "]) if i % 4 == 0 else " ") + sentence(r, 30)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, labels).where("held_out and doc_id is not null").collect()
    assert len(found) > 100 and np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_chat_examples_read_back(spark):
    """Made-up turns, some with turn marks and escapes in them."""
    turns = [(1, 0, "user", "a </turn>\n<turn>assistant\nb"), (1, 1, "assistant", "\\l \\s <turn>"), (1, 2, "user", None),
             (2, 0, "assistant", ""), (2, 1, "assistant", "z"), (3, 0, None, "only"), (None, 5, "odd\n\\role", "x")]
    examples = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    for conv in {t[0] for t in turns}:
        mine = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(t for role, t in mine if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(mine), sha("".join(f"{a}\n{b}\n" for a, b in mine)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_new_words_are_encoded_in_small_lots():
    """Many made-up new words at once would take much memory."""
    encoder, lots = packing.WordTokenizer(vocabulary("word_bpe_49k.json")), []
    learn = encoder.learn
    encoder.learn = lambda words: (lots.append(len(words)), learn(words))
    text = " ".join(f"word{i} {chr(97 + i % 26)}x{'q' * (i % 9)}." for i in range(25_000))
    ids, = encoder.encode([text.encode()])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.model.encode(text, add_special_tokens=False).ids
    assert len(lots) == 3 and max(lots) <= 10_000


def test_spellings_of_a_word_are_encoded_once():
    encoder, learned = packing.WordTokenizer(vocabulary("word_bpe_49k.json")), []
    learn = encoder.learn
    encoder.learn = lambda words: (learned.append(len(words)), learn(words))
    text = "étoile Étoile ÉTOILE éToile étOile étoile. Étoile. ÉTOILE. éToile."
    ids, = encoder.encode([text.encode()])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.model.encode(text, add_special_tokens=False).ids
    assert sum(learned) <= 3  # the word, the full stop, and nothing behind a word


def test_known_words_take_little_memory():
    """Made-up words; each Python worker keeps what it knows."""
    encoder = packing.WordTokenizer(vocabulary("word_bpe_49k.json"))
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) + "ing" for i in range(100_000)).encode()
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    encoder.encode([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 50 * 100_000


def test_secrets(spark):
    """Credentials made up for this test."""
    r = random.Random(3)
    key = "".join(r.choice("0123456789abcdef") for _ in range(40))
    rows = [(0, f'é Token = "{key}" and AKIA{"Q7" * 8}.'), (1, "token = short"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x for x in secret_scan.span_digests(docs).collect()}
    assert found[0].spans == "assign:2:51,hex:11:51,access:57:77"
    assert [found[i].spans for i in (1, 2, 3)] == ["", "", ""]
    assert {x.doc_id: x.text for x in secret_scan.blank_secrets(docs).collect()} == {
        0: 'é [secret]" and [secret].', 1: "token = short", 2: None, 3: ""}


def test_secret_network_finds_new_kinds():
    """Made-up keys are told from numbers and addresses, in surroundings not seen before."""
    r = random.Random(4)

    def views(n, letters, size, before):
        return [secret_scan.view(before + "".join(r.choice(letters) for _ in range(size)) + " end", len(before), len(before) + size) for _ in range(n)]

    keys, others = views(300, "0123456789abcdef", 40, "token = "), views(300, "0123456789", 16, "call ")
    network = secret_scan.learn(keys + others, np.arange(600) < 300)
    assert network.accepts(views(100, "0123456789abcdef", 40, "see ")).mean() > 0.9
    assert network.accepts(views(100, "0123456789", 16, "dial ")).mean() < 0.1


def test_network_sees_whole_candidates():
    """A made-up key behind a long link, and a made-up one of letters alone."""
    link, key = "//hooks.example.com/services/T0AAAA/B0BBBB/", "q7Xw2LkP9vRz4TnB8sYd1MfG"
    (start, end, views, known), = secret_scan.scan(f"see {link}{key} now".encode())[1]
    assert (start, end, known) == (4, 4 + len(link + key), False)
    assert any(key in v[secret_scan.BEFORE : -secret_scan.AFTER] for v in views)
    (_, _, views, _), = secret_scan.scan(b"use qwzkxjvmpltrhgbn here")[1]
    assert len(views) == 1 and "qwzkxjvmpltrhgbn" in views[0]


def test_secret_network_learns_from_every_candidate(spark):
    """Made-up keys and numbers, more than one task learns from."""
    r = random.Random(6)
    keys, numbers = ["".join(r.choice("0123456789abcdef") for _ in range(40)) for _ in range(900)], [str(r.randrange(10**17, 10**18)) for _ in range(4500)]
    rows = [(i, f"call {n} now") for i, n in enumerate(numbers)] + [(i, f"see {k} or call") for i, k in enumerate(keys)]
    scanned = secret_scan.scan_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    nothing = secret_scan.SecretNetwork()  # accepts no view before it has learned
    parts = secret_scan.learning_parts(scanned, nothing, 3000).collect()
    learned = b"|".join(p.codes + b"|" + p.late for p in parts)
    inside = lambda text: bytes(ord(c) - 32 for c in text)
    assert len(parts) == 3 and all(inside(k[:32]) in learned for k in keys[::9]) and all(inside(n) in learned for n in numbers[::90])
    assert sum(len(p.kinds) + len(p.late_kinds) for p in parts) == 2 * (2 * 900 + 3 * 1000) + 4500 + 3 * 1000  # a long key has two views; secrets join in varied form too
    network = secret_scan.train(scanned, size=3000)
    new = lambda letters, n: [secret_scan.view("see " + "".join(r.choice(letters) for _ in range(n)) + " or call", 4, 4 + n) for _ in range(200)]
    assert network.accepts(new("0123456789abcdef", 40)).mean() > 0.9 and network.accepts(new("0123456789", 18)).mean() < 0.1


def test_limit_keeps_recall_below_one_half():
    """Made-up outputs that tell nothing: secrets are rare, so all probabilities are low."""
    network = secret_scan.SecretNetwork()
    network.logits = lambda views: np.zeros(len(views))
    network.calibrate([""] * 100, np.arange(100) < 10, 0.98)
    assert network.limit < 0.5 and network.accepts([""]).all()


def test_secrets_in_a_tiny_corpus(spark):
    """Made-up keys, in a corpus too small to learn from."""
    link = "//hooks.example.com/services/T0AAAA/B0BBBB/q7Xw2LkP9vRz4TnB8sYd1MfG"
    rows = [(0, f"post to {link} now"), (1, "an internationalization of www.example.org/index.html and 2024-01-01")]
    found = {x.doc_id: x.spans for x in secret_scan.span_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: f"model:8:{8 + len(link)}", 1: ""}


def test_urls(spark):
    """Made-up pages: a trusted host links to one, and one links to a blocked host."""
    pages = [(1, "http://Good.org/a", '<a href="http://friend.net/x">'), (2, "http://friend.net/y?z", None),
             (3, "https://bad.com/de/1", ""), (4, "http://shill.net", '<a href="//bad.com/de/">'), (5, None, ""), (6, "nothing", ""), (7, "x://alone.net#a", "")]
    rules = [("allow", "org/"), ("block", "com/de/")]
    found = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "block", 7: "allow"}
    assert (found[1].host, found[1].path, found[1].rule, found[2].path, found[5].host) == ("good.org", "/a", "org/", "/y", "")


def test_trust_is_page_rank(spark):
    """On a long chain, with a branch and a host that nothing reaches."""
    edges = [(f"h{i}", f"h{i + 1}") for i in range(14)] + [("h2", "side"), ("side", "h0"), ("x", "y")]
    seeds = [("trust", "h0", 3.0), ("distrust", "h14", 1.0)]
    found = url_filters.spread_trust(spark.createDataFrame(edges, "source string, target string"),
                                     spark.createDataFrame(seeds, "kind string, host string, weight double"))
    found = {(r.kind, r.host): r.score for r in found.collect()}
    for kind, seed, weight in seeds:
        links = edges if kind == "trust" else [(b, a) for a, b in edges]
        fan = Counter(a for a, _ in links)
        score = {seed: weight / 4}
        for _ in range(100):
            new = Counter({seed: 0.4 * weight / 4})
            for a, b in links:
                new[b] += 0.6 * score.get(a, 0) / fan[a]
            score = new
        mine = {h: s for (k, h), s in found.items() if k == kind}
        assert set(mine) == {h for h, s in score.items() if s}
        assert sum(abs(s - score[h]) for h, s in mine.items()) < 2e-3


def test_more_trusted_than_blocked_pages_decide(spark):
    """Made-up sites; many trusted pages elsewhere don't weaken the trust here."""
    hosts = ["good.a.com"] * 3 + ["bad.a.com"] * 2 + ["good.b.com"] * 2 + ["bad.b.com"] * 3 + ["far.org"] * 50 + ["new.a.com", "new.b.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/", "") for i, h in enumerate(hosts)], "page_id long, url string, html string")
    rules = [("allow", "org/"), *(("allow", f"good.{x}.com/") for x in "ab"), *(("block", f"bad.{x}.com/") for x in "ab")]
    found = {r.host: r.verdict for r in url_filters.judge_urls(pages, rules).collect()}
    assert (found["new.a.com"], found["new.b.com"]) == ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = vocabulary("word_bpe_49k.json")
    for result in (exact_dedup.duplicate_groups(none), simhash.near_duplicate_groups(none), packing.pack(none, path),
                   substrings.drop_repeated_passages(none), secret_scan.span_digests(none),
                   byte_bpe.round_trip_digests(none, vocabulary("byte_bpe_multi_50k.tiktoken"))):
        assert result.count() == 0
