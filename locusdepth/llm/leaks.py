"""Benchmark passages in training texts, found by greedy string tiling.

Five-word seeds shared with a benchmark item pick the pairs of text and item.
Greedy string tiling then marks the longest run of words that both have, again
and again, without overlaps, until none of five words is left; running
Karp-Rabin hashes compare all runs of a length at once. The share of the item's
words under tiles is its coverage, however the passage was reordered or cut up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusdepth.llm import words as W

SHORTEST = 5
COVERAGE = 0.6
BLOCK_BYTES = 16 << 20


def _runs(tokens: np.ndarray, length: int, sums: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of each run of ``length`` tokens, from running sums."""
    return (sums[length:] - sums[:-length]) * W._power(W._BACK, len(tokens))[:len(tokens) - length + 1]


def tiles(text: np.ndarray, item: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiling of two arrays of word hashes: (start in text, start in item, length)."""
    text, item = text.copy(), item.copy()
    found, used = [], 0
    while True:
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(t * W._power(W._STEP, len(t)), dtype=np.uint64)])
                for t in (text, item)]
        low, high = shortest - 1, min(len(text), len(item))
        while low < high:  # a common run of a length holds one of every shorter length
            middle = (low + high + 1) // 2
            if np.isin(_runs(item, middle, sums[1]), _runs(text, middle, sums[0])).any():
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            return found
        at = {}
        for i, run in enumerate(_runs(text, low, sums[0]).tolist()):
            at.setdefault(run, []).append(i)
        marked_text, marked_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
        for j, run in enumerate(_runs(item, low, sums[1]).tolist()):
            for i in at.get(run, ()):
                if not marked_item[j:j + low].any() and not marked_text[i:i + low].any():
                    marked_text[i:i + low] = marked_item[j:j + low] = True
                    found.append((i, j, low))
        for side, marked in ((text, marked_text), (item, marked_item)):  # marked words match nothing any more
            side[marked] = W.mix(np.arange(used, used + marked.sum(), dtype=np.uint64) + np.uint64(1 << 40))
            used += int(marked.sum())


class Items:
    """Benchmark items of one block, with their seeds in hash order.

    ``short`` holds the items with fewer words than a seed, by their number of words.
    """

    def __init__(self, ids: list, texts: list[str], shortest: int):
        self.ids, self.shortest = ids, shortest
        self.words, self.first = W.word_hashes(*W.text_bytes(pa.array(texts, pa.string())), lower=True)[:2]
        seeds, begin = W.shingles(self.words, self.first, shortest, short=False)
        self.owner = np.repeat(np.arange(len(ids)), np.diff(self.first))  # of each word
        count = np.diff(begin)
        place = np.arange(len(seeds)) + np.repeat(self.first[:-1] - begin[:-1], count)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.place = seeds[order], place[order]
        self.short = {}
        for size in range(1, shortest):
            some = np.flatnonzero(np.diff(self.first) == size)
            if len(some):
                whole = W.shingles(self.words, self.first, size, short=False)
                self.short[size] = some, whole[0][whole[1][some]]

    def _short_leaks(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Rows that hold a whole item of fewer words than a seed."""
        for size, (items, whole) in self.short.items():
            runs, begin = W.shingles(words, first, size, short=False)
            at = np.flatnonzero(np.isin(runs, whole))
            row = np.searchsorted(begin, at, "right") - 1
            for r, run in np.unique(np.stack([row.astype(np.uint64), runs[at]]), axis=1).T:
                for item in items[whole == run]:
                    yield int(r), int(item), size, size

    def _likely(self, low: np.ndarray, high: np.ndarray, coverage: float) -> np.ndarray:
        """Items with enough words under the seeds at these places of the seed order to reach the coverage."""
        pairs = np.unique(np.stack([low, high]), axis=1)
        count = pairs[1] - pairs[0]
        entry = np.repeat(pairs[0] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        under = np.unique(self.place[entry][:, None] + np.arange(self.shortest))
        items, covered = np.unique(self.owner[under], return_counts=True)
        return items[covered >= coverage * np.diff(self.first)[items]]

    def leaks(self, column: pa.Array, coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, words under tiles, words of the item) where the coverage is reached."""
        words, first = W.word_hashes(*W.text_bytes(column), lower=True)[:2]
        yield from self._short_leaks(words, first)
        seeds, begin = W.shingles(words, first, self.shortest, short=False)
        low, high = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        for row in np.unique(np.searchsorted(begin, np.flatnonzero(high > low), "right") - 1):
            a, b = begin[row], begin[row + 1]
            hits = a + np.flatnonzero(high[a:b] > low[a:b])
            for item in self._likely(low[hits], high[hits], coverage):
                target = self.words[self.first[item]:self.first[item + 1]]
                own = W.shingles(target, np.array([0, len(target)]), self.shortest, short=False)[0]
                shared = hits[np.isin(seeds[hits], own)] - a
                # Only words under a seed of the item can lie under a tile; a gap keeps islands apart.
                under = np.unique((shared[:, None] + np.arange(self.shortest)).ravel())
                gaps = np.flatnonzero(np.diff(under) > 1) + 1
                island = np.insert(words[first[row] + under], gaps, W.mix(gaps.astype(np.uint64) + np.uint64(1 << 50)))
                covered = sum(t[2] for t in tiles(island, target, self.shortest))
                if covered >= coverage * len(target):
                    yield int(row), int(item), covered, len(target)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, shortest: int) -> Iterator[Items]:
    """The benchmark in blocks of about 16 MB of text, each small enough for every task."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield Items([r["item"] for r in rows], [r["text"] for r in rows], shortest)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", shortest: int = SHORTEST,
               coverage: float = COVERAGE) -> DataFrame:
    """(id, item, covered_words, item_words, coverage) of each text and benchmark item it contains.

    Words are lower-cased (A-Z). An item of fewer than ``shortest`` words is found as a
    whole; null texts and items without words match nothing. The benchmark is the query
    set: it is handed to every task in blocks of bounded size, one pass over
    ``docs`` each, so documents are never shuffled.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(item_col, benchmark.schema[item_col].dataType),
        T.StructField("covered_words", T.LongType()), T.StructField("item_words", T.LongType()),
        T.StructField("coverage", T.DoubleType())])
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text_col, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in W.slices(batch, "text"):
                    rows = list(shared.value.leaks(part.column("text"), coverage))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array([r[0] for r in rows], pa.int64())),
                         pa.array([shared.value.ids[r[1]] for r in rows], benchmark_type),
                         pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int64()),
                         pa.array([r[2] / r[3] for r in rows], pa.float64())], names=schema.names)

        benchmark_type = pa.string() if isinstance(benchmark.schema[item_col].dataType, T.StringType) else pa.int64()
        found = found.unionByName(named.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", shortest: int = SHORTEST, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, found as in :func:`find_leaks`."""
    for items in _blocks(benchmark, item_col, item_text_col, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in W.slices(batch, text_col):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in shared.value.leaks(part.column(text_col), coverage)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
