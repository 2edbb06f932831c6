"""Token counts equal those of the tokenizer library, on any text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from locusdepth.llm import tokens


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def made_up_texts() -> list:
    rng = random.Random(8)
    parts = ["'s", "'re", "'", "'l", "'ll", "s", "re", " ", "  ", "\n", "\t", "\r\n", "é", "ß1", "12", "٣", "½", "字", " ",
             " ", "\x1c", "\x85", "🙂", "!", "...", "word", "The", "<|endoftext|>", "<|", "é", "'S", "x" * 70]
    texts = [None, "", " ", "  ", "a ", " a", "\n\na", "a\n\n", "don't 'tis we'll''s", "<|endoftext|>", " <|endoftext|> x"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    return [*texts, "ab " * 40_000, "z" * 30_000]


def test_counts_equal_the_library(path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = tokens.TokenCounter(file.read())
    texts = made_up_texts()
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert counter.count(pa.array(texts)).tolist() == want
    assert counter.count(pa.array(texts[::-1])).tolist() == want[::-1]
    assert [int(counter.count(pa.array([t]))[0]) for t in texts[:300]] == want[:300]


def test_other_columns_stay_and_empty_tables_work(spark, path):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, None)], "doc_id long, text string, n_tokens string")
    got = tokens.count_tokens(docs, path)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {1: 2, None: 0}
    assert tokens.count_tokens(docs.limit(0), path).collect() == []
