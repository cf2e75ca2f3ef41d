"""The whole corpus pipeline on a small made-up warehouse."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from accesslens.llm.queries import vocabulary
from accesslens.session import scratch_dir

WORDS = "river stone window garden letter music winter summer bread table horse silver quiet morning paper".split()


def test_pipeline_keeps_clean_documents_once(spark):
    r = random.Random(8)

    def prose(n):
        return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))

    # Made-up texts: toxic ones share an invented insult, one holds an invented password.
    clean = {i: prose(60) for i in range(40)}
    texts = list(clean.items()) + [(100 + i, f"you {'grobnik ' * 5}{prose(8)}") for i in range(30)]
    copies = [(200, clean[3]), (201, clean[3] + "\n"), (202, clean[4] + " again"), (None, clean[5]), (203, None), (204, ""), (205, None)]
    long, secret = (300, prose(60_000)), (301, prose(50) + ' password = "hunter2hunter2"')
    base = scratch_dir(spark, "small-warehouse")
    docs = [(t, i, "x", 1) for i, t in [*texts, *copies, long, secret]]
    spark.createDataFrame(docs, "text string, doc_id long, source string, row_id int").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, _ in texts], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")

    pieces = corpus_pipeline.run(spark, base).toPandas()
    kept = set(pieces.doc_id.dropna().astype(int))
    assert kept >= {*range(40), 300, 301} - {5} and not kept & {*range(100, 130), 200, 201, 202}
    model = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for name, text in ((0, clean[0]), long, (301, secret[1][: secret[1].index("password")] + "[secret]")):
        own = pieces[pieces.doc_id == name].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids[:-1][:50] == model.encode(text, add_special_tokens=False).ids[:50] and ids[-1] == 1
        assert "hunter2" not in model.decode(ids)
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
