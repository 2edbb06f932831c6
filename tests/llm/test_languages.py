"""Language identification: held-out accuracy, odd texts and error correction."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from locusdepth.llm import jobs, languages

SCHEMA = "doc_id long, text string, lang string, score int"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(got) > 150 and np.mean([r.lang_pred == r.lang for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_and_tables(spark):
    rows = [(1, "der die das und nicht ist ein", "de", 1), (2, "the and of with this that", "en", 1), (3, None, "en", 1),
            (4, "123 -- ,", None, 1), (5, "", "de", 1), (None, "THE AND OF THAT " * 9000, None, 1), (7, "é", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.train(docs)
    got = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert model.languages == ["de", "en"]
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, None)] == ["de", "en", "und", "und", "und", "en"]
    assert got[7].ambiguous and got[3].score == 0 and got[7].lang_pred in ("de", "en")
    nothing = languages.train(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}
    one = languages.train(docs.where("doc_id = 1"))
    assert Counter(r.lang_pred for r in languages.identify(docs, one).collect()) == {"de": 4, "und": 3}
    assert languages.identify(docs.where(F.lit(False)), model).collect() == []


def test_codewords_stay_apart():
    for classes in (2, 3, 5, 6, 40):
        code = languages.codewords(classes)
        apart = min(int((code[i] != code[j]).sum()) for i in range(classes) for j in range(i))
        assert apart >= (2 ** (classes - 2) if classes <= 5 else code.shape[1] // 5)
