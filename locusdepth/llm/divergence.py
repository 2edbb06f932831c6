"""How far the wording of sources drifts apart, priced on shared segment trees.

Each group of documents has a count for every term. A segment tree over the terms'
numbers stores those counts, and equal subtrees, of one group or of several, are one
node. To compare two groups their trees are walked together. A pair of nodes that
comes up many times is walked once and keeps its number of occurrences, so that
equal pairs are priced once. Terms are numbered by frequency: the long tail of rare
terms then holds few different subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusdepth.llm import words as W
from locusdepth.llm.store import written

SCALE = 10**9
SEGMENT = 1 << 15  # terms whose trees are compared in one task

# A-Z become lower case, other ASCII but letters a blank; the bytes of all other characters stay.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and rows that hold it, for each group of a slice of rows."""
    for batch in batches:
        for part in W.slices(batch, "text"):
            data, offsets = W.text_bytes(part.column("text"))
            texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(_FOLD[data].tobytes()))
            found = pc.ascii_split_whitespace(texts)
            row, term = pc.list_parent_indices(found), pc.list_flatten(found)
            real = pc.greater(pc.binary_length(term), 0)
            term = term.filter(real).dictionary_encode()
            many = max(len(term.dictionary), 1)
            groups = pa.table([part.column("lang"), part.column("source")], ["lang", "source"])
            groups = groups.append_column("row", pa.array(np.arange(len(part))))
            firsts = groups.group_by(["lang", "source"]).aggregate([("row", "min")])
            number = groups.join(firsts, ["lang", "source"]).sort_by("row")
            group = number["row_min"].to_numpy()
            pairs, n = np.unique(row.filter(real).to_numpy() * many + term.indices.to_numpy().astype(np.int64), return_counts=True)
            held, at = np.unique(group[pairs // many] * many + pairs % many, return_inverse=True)
            first = pa.array(held // many)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(first), part.column("source").take(first),
                 term.dictionary.take(pa.array(held % many)).cast(pa.string()),
                 pa.array(np.bincount(at, n, len(held)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(held)))],
                names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of rows with lang, source and text, none of them null."""
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed(n: Column, total: Column, terms: Column) -> Column:
    """Billionths of a term with ``n`` of ``total`` occurrences, one added to each of ``terms`` terms; exact."""
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE), total + terms)


def _price(p, q):
    """The squared difference relative to ``q``, in whole numbers."""
    return (p - q) * (p - q) // q


class SegmentTrees:
    """Segment trees of several rows of counts with one node for each different subtree."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        # Beyond the last term the trees hold -1, which is not priced.
        padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        self.values, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children = []
        while nodes.shape[1] > 1:
            many = int(nodes.max()) + 1
            made, nodes = np.unique(nodes[:, ::2].astype(np.int64) * many + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.children.append((made // many, made % many))
        self.roots = nodes[:, 0]

    def common(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(leaf of a, leaf of b, terms) for each different pair of counts that two rows have side by side."""
        x, y, times = self.roots[a:a + 1], self.roots[b:b + 1], np.ones(1, np.int64)
        for left, right in reversed(self.children):
            many = int(max(left.max(), right.max())) + 1
            pairs, at = np.unique(np.concatenate([left[x] * many + left[y], right[x] * many + right[y]]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, times]), len(pairs)).astype(np.int64)
            x, y = pairs // many, pairs % many
        real = self.values[x] >= 0
        return x[real], y[real], times[real]


def _compared(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Prices of all ordered pairs of sources over one segment of a language's terms."""
    marks = rows.filter(pc.is_null(rows["id"])).sort_by("source")
    counted = rows.filter(pc.is_valid(rows["id"]))
    source = marks["source"].combine_chunks()
    counts = np.zeros((len(marks), marks["width"][0].as_py()), np.int64)
    counts[pc.index_in(counted["source"], source).to_numpy(), counted["id"].to_numpy()] = counted["n"].to_numpy()
    trees = SegmentTrees(counts)
    share = np.array([[1 + SCALE * (int(n) + 1) // whole for n in trees.values] for whole in marks["whole"].to_pylist()], np.int64)
    out = []
    for a in range(len(marks)):
        for b in range(a):
            x, y, times = trees.common(a, b)
            p, q = share[a][x], share[b][y]
            out += [(a, b, int((_price(p, q) * times).sum())), (b, a, int((_price(q, p) * times).sum()))]
    a, b, value = np.array(out, np.int64).reshape(-1, 3).T
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": source.take(pa.array(a)),
                     "item": source.take(pa.array(b)), "value": pa.array(value)})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) group of ``docs``.

    Terms are runs of letters, all characters beyond ASCII included, with A-Z lower-cased;
    each language keeps those in at least ``min_docs`` of its rows. A group's share of a term
    counts billionths of its occurrences, one more for each kept term. Part ``pair`` lists
    the other sources of the language by how far the group's shares are from theirs (squared
    difference relative to theirs, summed over the kept terms). Part ``term`` lists
    up to ``top_terms`` terms that the group uses more than its language does. Nulls count as
    empty text. A group without terms is listed, and so is each language, with 0 where it keeps none.
    Values are exact as long as a segment's counts stay below 2**63.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = written(term_counts(named), "term-counts")
    kept = written(counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))

    # Sorted parts of bounded size number the terms: the part is a segment, the place in it the term.
    parts = max(1, -(-2 * kept.count() // SEGMENT))
    numbered = written(kept.repartitionByRange(parts, "lang", F.desc("lang_n"), "term")
                       .sortWithinPartitions("lang", F.desc("lang_n"), "term")
                       .withColumn("id", F.monotonically_increasing_id()), "numbered-terms")
    numbered = numbered.withColumn("segment", F.shiftright("id", 33))
    segments = numbered.groupBy("lang", "segment").agg(F.min("id").alias("start"), F.count("*").cast("int").alias("width"))
    held = written(counted.select("lang", "source", "term", "n").join(numbered, ["lang", "term"])
                   .select("lang", "source", "term", "n", "lang_n", "segment", "id"), "held-terms")
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                     .join(terms, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "groups")

    marks = groups.join(segments, "lang").select(
        "lang", "segment", "source", (F.col("total") + F.col("terms")).alias("whole"), "width",
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("n"))
    rows = held.join(segments, ["lang", "segment"]).select(
        "lang", "segment", "source", F.lit(None).cast("long").alias("whole"), F.lit(None).cast("int").alias("width"),
        (F.col("id") - F.col("start")).alias("id"), "n")
    priced = (marks.unionByName(rows).groupBy("lang", "segment")
              .applyInArrow(_compared, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").join(priced, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    own = held.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), smoothed(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        smoothed(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    typical = own.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item",
                                        F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
