"""Spelling variants: words one edit apart, grouped under the most frequent form.

An edit can spoil only one of two disjoint bigrams of a word. So each word gets two
disjoint *pivots* among its rarest bigrams, and a word one edit away holds at least
one of them. If that word's rarest bigrams reach further, the pivot is among them.
The join therefore looks pivots up among the rare bigrams of other words. One edit
also leaves either all before the pivot or all after it in place, which limits its
position: the join asks for that side to be equal and for a length at most one apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.llm import words as W
from locusdepth.llm.store import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PREFIX = 3  # one edit spoils at most two bigrams


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            texts = part.column("text").to_pylist()
            for at in range(0, len(texts), 64):
                some = [RUN.findall((t or "").translate(FOLD)) for t in texts[at:at + 64]]
                size = np.array([len(found) for found in some])
                if not size.sum():
                    continue
                codes = pa.array([w for found in some for w in found], pa.string()).dictionary_encode()
                many = len(codes.dictionary)
                pairs, n = np.unique(np.repeat(np.arange(len(some)), size) * many
                                     + codes.indices.to_numpy().astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at + pairs // many)),
                     codes.dictionary.take(pa.array(pairs % many)), pa.array(n.astype(np.int64))],
                    names=["id", "word", "n"])


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word, n): how often each word occurs in each row's whole text.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. A
    null text has none.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(_counted, f"id {kind}, word string, n long").withColumnRenamed("id", id_col)


def _pivots(held: list[int]) -> tuple[list[int], int, int, int]:
    """(rare bigrams, the two pivots, the last rare bigram), all by position.

    ``held`` has a number for each bigram of a word, lower for rarer ones. Repeats of the
    last rare one are rare too. The scan keeps the cheapest rare bigram that ends before
    the current one starts, and with it the cheapest disjoint pair so far.
    """
    last = sorted(held)[min(PREFIX, len(held)) - 1]
    rare = [pos for pos, n in enumerate(held) if n <= last]
    best, cheapest, before = None, None, 0
    for pos in rare:
        while rare[before] + 2 <= pos:
            if cheapest is None or held[rare[before]] < held[cheapest]:
                cheapest = rare[before]
            before += 1
        if cheapest is not None and (best is None or held[cheapest] + held[pos] < held[best[0]] + held[best[1]]):
            best = cheapest, pos
    return rare, *best, last


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two keys of each word's pivots and the keys under which its rare bigrams are found.

    "<" keys are starts of words and find edits to the right of the first pivot; ">" keys are
    ends and find edits to the left of the second. Edits between the two are left to the
    longer key. The other then finds edits beyond the other pivot only, so that all of
    ``whole``, up to that pivot, must be equal.
    """
    for batch in batches:
        out = []
        flat, ends = batch.column("held").flatten().to_pylist(), np.cumsum(batch.column("held").value_lengths())
        for word, end in zip(batch.column("word").to_pylist(), ends.tolist()):
            rare, first, second, last = _pivots(flat[end - len(word) + 1:end])
            start, tail = word[:first + 2], word[second:]
            by_start = len(start) > len(tail)
            out.append((word, True, start, start if by_start else word[:second], last))
            out.append((word, False, tail, word[first + 2:] if by_start else tail, last))
            for pos in rare:
                out.append((word, True, word[:pos + 2], None, last))
                out.append((word, False, word[pos:], None, last))
        kinds = (pa.string(), pa.bool_(), pa.string(), pa.string(), pa.int64())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                                             names=["word", "starts", "key", "whole", "last"])


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): all pairs a < b of the distinct ``word`` values exactly one edit apart.

    An edit inserts, deletes or replaces one code point. Words have at least five.
    """
    grams = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 2)).alias("pos")).select(
        "word", "pos", F.expr("substring(word, pos + 1, 2)").alias("gram"))
    # One order of all bigrams, rarest first; the checksum parts those that are equally rare, and nothing depends on it.
    held = written(grams.groupBy("gram").agg(
        (F.count("*") * 2**20 + F.crc32(F.encode("gram", "utf-8")) % 2**20).alias("held")), "bigrams")
    listed = grams.join(held, "gram").groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("pos", "held"))).alias("grams")).select("word", F.col("grams.held").alias("held"))
    keys = written(listed.mapInArrow(_keys, "word string, starts boolean, key string, whole string, last long"), "word-keys")
    size = F.char_length("word")
    pivots = keys.where("whole is not null").select(
        "starts", "key", "whole", F.explode(F.sequence(size - 1, size + 1)).alias("size"),
        F.col("word").alias("a"), F.col("last").alias("a_last"))
    index = keys.where("whole is null").select(
        "starts", "key", size.alias("size"), F.col("word").alias("b"), F.col("last").alias("b_last"))
    return (pivots.join(index, ["starts", "key", "size"]).where("a_last <= b_last")
            .where("if(starts, startswith(b, whole), endswith(b, whole)) and a != b")
            .where(F.levenshtein("a", "b", 1) == 1)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by doubling: each step follows the form's own steps so far."""
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "roots")
        now = step.drop("moved")
        if step.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words`` that counts.

    ``words`` has rows of (word, n), which are summed; null words are left out. Words
    count with at least ``min_length`` (five or more) code points and ``min_count``
    occurrences. ``n_near`` counts the words one edit away. The most frequent of them,
    the first by code point among equals, is the word's ``form`` if it occurs at least
    ``times`` as often (two or more). ``root`` follows forms to the last one.
    """
    known = written(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
                    .where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    pairs = written(near_words(known), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (both.join(known.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("top")))
    judged = written(known.join(near, "word", "left").withColumn("form_n", -F.col("top.less"))
                     .withColumn("fits", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
                     .select("word", F.when(F.col("fits"), F.col("top.b")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(F.col("fits"), F.col("form_n")).alias("form_n")), "forms")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
