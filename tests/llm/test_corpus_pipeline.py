"""The pipeline over a small made-up corpus: every stage's decisions take effect."""

import random

import numpy as np
from test_text_operators import prose
from tokenizers import Tokenizer

import corpus_pipeline
from telemetra.llm.tokens import vocabulary_path

QUESTION = "a farmer has 17 red hens and 25 white hens and sells half of them at the market. How many hens are left in the end?"


def test_pipeline(spark, scratch):
    clean = {i: prose(i, 150) for i in range(60)}
    rows = [(i, f"Home News About us\n{t}") for i, t in clean.items()]
    rows += [(100, "too short"), (101, None), (102, ""), (3, rows[3][1])]  # the last repeats a row
    words = prose(5, 150).split()
    rows += [(103, rows[5][1]), (104, f"{prose(104, 90)} {QUESTION.replace('17', '71')} {prose(105, 90)}"), (105, " ".join(words[:3] * 60))]
    random.Random(0).shuffle(rows)
    spark.createDataFrame([(i, t, "en", "site", len(t or ""), "own") for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    documents = {}
    for r in corpus_pipeline.run(spark, scratch).orderBy("doc_id", "piece").collect():
        documents.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    plain = Tokenizer.from_file(vocabulary_path())
    assert documents == {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in clean.items()}

    # without any documents, every stage still returns a table
    docs = spark.read.parquet(f"{scratch}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, scratch)
        assert done.count() == 0 and (name == "packing" or done.columns == docs.columns)
