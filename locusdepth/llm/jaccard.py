"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Documents are routed to *cells* of similar documents and each cell is searched
with signature trees: a node holds the OR of its documents' shingle bitmaps and
the range of their set sizes, and two trees are walked together, leaving out
pairs of nodes whose largest possible overlap cannot reach the threshold.

Routing uses 32 keys of 5 min-hashes a document. Two documents that reach a
similarity of 0.85 share none of them with a probability below 1e-8, so the
search is exact up to that; every reported link is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.llm import words as W
from locusdepth.llm.components import connected_components
from locusdepth.llm.store import written

BANDS, ROWS = 32, 5
CELL_DOCS, CELL_SHINGLES = 1024, 4 << 20
FAN = 8

_rng = np.random.Generator(np.random.PCG64(11))
_MUL = (_rng.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1))[:, None]
_ADD = _rng.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32)[:, None]
_FOLD = _rng.integers(0, 2**63, ROWS, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    data, offsets = W.text_bytes(column)
    grams, first = W.shingles(*W.word_hashes(data, offsets, lower=True)[:2], k)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(grams[a:b])


def _bands(found: np.ndarray) -> np.ndarray:
    """The routing keys of a shingle set: one for each band of min-hashes."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 256):
        np.minimum(least, (low[i:i + 256] * _MUL + _ADD).min(1), out=least)
    folded = (least.reshape(BANDS, ROWS) * _FOLD).sum(1, dtype=np.uint64)
    return W.mix(folded + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sketches(k: int):
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("same", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                n, same, bands = [], [], []
                for found in shingle_sets(part.column("text"), k):
                    n.append(len(found))
                    same.append(np.array([found.sum(dtype=np.uint64), W.mix(found + np.uint64(1)).sum(dtype=np.uint64)])
                                .tobytes() if len(found) else None)
                    bands.append(_bands(found) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], schema=schema)
    return run


class SignatureTree:
    """Bitmaps and size ranges over documents in an order that puts similar ones side by side."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        size = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, found in zip(maps, sets):
            at = (found & np.uint64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(row, at >> 3, (1 << (at & 7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        self.levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            at = np.arange(0, len(maps), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def span(self, level: int, node: int) -> slice:
        width = FAN ** level
        return slice(node * width, min((node + 1) * width, len(self.levels[0][0])))


def _may_link(x, y, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes i of level x and j of level y can hold a link, for all pairs."""
    (map_x, low_x, high_x, spare_x), (map_y, low_y, high_y, spare_y) = x, y
    common = np.bitwise_count(map_x[i][:, None] & map_y[j][None]).sum(2, dtype=np.int64)
    most = common + np.minimum(spare_x[i][:, None], spare_y[j][None])
    low, high = low_x[i][:, None], high_x[i][:, None]
    return ((most * (100 + percent) >= percent * (low + low_y[j][None]))
            & (100 * high >= percent * low_y[j][None]) & (100 * high_y[j][None] >= percent * low))


def links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the same documents as all links between two lists of shingle sets.

    ``right=None`` searches ``left`` against itself. Indexes count ``left``, then
    ``right``. Pairs already joined by earlier links are not looked at again.
    """
    sets = left + (right or [])
    largest = max(map(len, sets))
    bits = 1 << min(15, max(9, (4 * largest).bit_length()))
    trees = [SignatureTree(left, bits)]
    trees.append(trees[0] if right is None else SignatureTree(right, bits))
    shift = 0 if right is None else len(left)
    group = np.arange(len(sets))
    top = max(len(t.levels) for t in trees) - 1
    stack = [(min(top, len(trees[0].levels) - 1), 0, min(top, len(trees[1].levels) - 1), 0)]
    while stack:
        lx, i, ly, j = stack.pop()
        a, b = trees[0].span(lx, i), trees[1].span(ly, j)
        joined = group[a], group[b.start + shift:b.stop + shift]
        if (lx or ly) and min(g.min() for g in joined) == max(g.max() for g in joined):
            continue
        if lx or ly:
            at = [np.arange(n * FAN, min((n + 1) * FAN, len(t.levels[level - 1][0]))) if level else np.array([n])
                  for t, level, n in ((trees[0], lx, i), (trees[1], ly, j))]
            lx, ly = max(lx - 1, 0), max(ly - 1, 0)
            may = _may_link(trees[0].levels[lx], trees[1].levels[ly], *at, percent)
            for p, q in zip(*np.nonzero(may)):
                x, y = int(at[0][p]), int(at[1][q])
                if right is not None or x <= y:
                    stack.append((lx, x, ly, y))
            continue
        x, y = i, j + shift
        if x == y or group[x] == group[y]:
            continue
        common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
        if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
            group[group == group[y]] = group[x]
            yield x, y


def _search(k: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def cell(ids: list[int], sides: list[int], sets: list[np.ndarray], across: bool) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=lambda i: (sides[i] if across else 0, int(sets[i][0]), len(sets[i]), ids[i]))
        cut = sum(1 for i in order if sides[i] == min(sides)) if across else len(order)
        found = [sets[i] for i in order]
        pairs = list(links(found[:cut], found[cut:] if across else None, percent)) if 0 < cut and len(order) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[order[p[s]]] for p in pairs], pa.int64()) for s in (0, 1)],
                                          schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, ([], [], [])
        for batch in batches:
            for part in W.slices(batch, "text"):
                keys = zip(*(part.column(c).to_pylist() for c in ("component", "low", "high", "side", "id")))
                for (*key, side, name), found in zip(keys, shingle_sets(part.column("text"), k)):
                    if key != at:
                        if at:
                            yield cell(*held, across=at[1] != at[2] and len(set(held[1])) > 1)
                        at, held = key, ([], [], [])
                    if len(found):
                        for put, value in zip(held, (name, side, found)):
                            put.append(value)
        if at:
            yield cell(*held, across=at[1] != at[2] and len(set(held[1])) > 1)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Words are lower-cased (A-Z) and a document's set holds its distinct ``k``-word
    shingles, or its whole sequence as one if it has fewer words. Documents link
    when their sets' Jaccard similarity is at least ``percent`` per cent. The
    component is the smallest id reachable by links. A null or wordless text has
    no shingles and links with nothing; rows with a null id are kept and take
    part through equal texts only. Equal sets are handled as one, so copies cost
    one row each; large groups of similar documents are cut into bounded cells
    that are compared pairwise.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(named.mapInArrow(_sketches(k), "id long, n long, same binary, bands array<long>"), "sketches")
    distinct = (sketches.where("same is not null and id is not null").groupBy("same")
                .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    distinct = written(distinct, "distinct-sets")
    keys = distinct.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("held")).where("held > 1")
    near = connected_components(keys.join(hubs.drop("held"), "band"), "id", "hub").withColumnRenamed("node", "id")

    near = near.join(distinct.select("id", "n"), "id")
    parts = near.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / CELL_DOCS), F.ceil(F.sum("n") / CELL_SHINGLES)).alias("parts"))
    cells = (near.join(parts, "component")
             .withColumn("side", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "side", "id"))
    members = (named.join(cells, "id").repartition("component", "low", "high")
               .sortWithinPartitions("component", "low", "high"))
    linked = connected_components(members.mapInArrow(_search(k, percent), "a long, b long"), "a", "b")

    classes = (distinct.select("same", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
               .select("same", F.coalesce("component", "id").alias("component_id")))
    return (sketches.join(classes, "same", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
