"""The whole pipeline on a small made-up corpus in which each stage has something to do."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_its_part(spark, tmp_path):
    chance = random.Random(3)
    prose = lambda: ". ".join(" ".join(f"{chance.choice('bdfklmnrst')}{chance.choice('aeiou')}{chance.choice('lmnrst')}{chance.choice('aeiou')}" for _ in range(9)).capitalize() for _ in range(7))
    junk = lambda: " | ".join(f"{chance.randint(0, 99)}%" for _ in range(60))
    texts = [f() for _ in range(90) for f in (prose, junk)]
    copy, quoting, leaking = 10, 20, 30
    question = prose()
    shared = texts[2][40:140]
    texts[copy] = texts[4]
    # The marks keep the neighbouring characters from being shared too.
    texts[quoting] = f"{prose()}<{shared}>{prose()}"
    texts[leaking] = f"{prose()} {question} {prose()}"
    tables = {
        "documents": ([(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1 - i % 2, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q", question)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good = set(range(0, len(texts), 2))
    assert [set(k) for k in kept] == [good, good - {copy}, good - {copy}, good - {copy, leaking}]
    assert kept[2][quoting] == texts[quoting].replace(shared, "") and all(kept[2][i] == texts[i] for i in kept[2] if i != quoting)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(kept[-1])
