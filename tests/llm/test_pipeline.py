"""All stages of the corpus pipeline in a row, on documents made up for the test."""

from __future__ import annotations

import os
import random

from adspark.llm import bpe

import corpus_pipeline

#: Made up: names that stages use for columns of their own.
CLASHES = ("__id", "__hash", "__spans", "__row", "__from", "__words", "__language", "pass")


def test_all_stages_on_odd_documents(spark, scratch):
    rng = random.Random(8)
    pools = {"aa": ["banesh", "kelor", "mitun", "ost"], "bb": ["zogwu", "quxiv", "yebbo", "vru"]}
    prose = lambda lang, size: " ".join("".join(rng.choices(pools[lang], k=rng.randint(1, 3))) for _ in range(size))
    texts = [(prose(lang, rng.randint(40, 200)), lang) for lang in ("aa", "bb") for _ in range(60)]
    texts += [(prose("aa", 200_000), "aa"), (None, "aa"), ("", None), (" \n", "bb"), texts[0], texts[0], (texts[1][0] + ' password = "h0nest2good" ', "aa")]
    rows = [(None if i == 5 else i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), *["clash"] * len(CLASHES)) for i, (t, lang) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    docs = spark.createDataFrame(rows, schema).repartition(4)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        assert docs.schema.names == schema.replace(" long", "").replace(" string", "").split(", "), name
    coder, originals = bpe.Coder(bpe.default_vocabulary()), dict(enumerate(t for t, _ in texts))
    held = docs.collect()
    assert {r["doc_id"] for r in held}.isdisjoint({len(texts) - i for i in (2, 3, 4, 5, 6)}) and all(r["__row"] == "clash" for r in held)
    assert all(r["text"] in originals[5 if r["doc_id"] is None else r["doc_id"]] for r in held if "<" not in r["text"])
    assert not any("h0nest2good" in r["text"] for r in held)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert sorted(coder.decode(r["ids"]) for r in encoded) == sorted(r["text"] for r in held)
