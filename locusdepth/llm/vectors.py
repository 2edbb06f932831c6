"""Near-duplicate vectors by exact cosine similarity, through range joins in subspaces.

Vectors of length one are rotated at random and cut into blocks of coordinates.
A pair within the squared distance that the similarity allows must, in at least
one block, stay within that block's share of it. So each block is joined on its
own: hyperplanes through the group's mean cut the block into cells, and a vector
also visits the cells that its share can reach. Pairs within their share are
verified on the whole vectors. The first block that finds a pair counts it, so no
pair counts twice and none has to be written down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.llm.components import connected_components
from locusdepth.llm.store import written

BLOCKS = 4
CELL_ROWS = 2048      # a group is cut until its cells hold about so many vectors
TILE_ROWS = 16384     # larger cells are compared in tiles of so many
STRIP = 1024
SLACK = 1e-9


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def blocks(size: int) -> list[slice]:
    """The coordinates of each block."""
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def shares(size: int, cosine: float) -> list[float]:
    """Each block's share of the squared distance, in proportion to its coordinates."""
    return [(2 - 2 * cosine + SLACK) * (b.stop - b.start) / size for b in blocks(size)]


def _lists(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of the lists in a column; nulls and empty lists are left out."""
    lengths = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], np.int64)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        flat = column.take(pa.array(rows)).flatten()
        yield rows, flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the rotated unit vector and a digest that tells different vectors of a label apart."""
    for batch in batches:
        label = batch.column("label").to_pylist()
        turned, same = [None] * len(batch), [None] * len(batch)
        for rows, matrix in _lists(batch.column("vector")):
            size = matrix.shape[1]
            top = np.abs(matrix).max(1)
            usable = np.isfinite(matrix).all(1) & (top > 0)
            scaled = matrix[usable] / top[usable, None]
            units = (scaled / np.sqrt((scaled * scaled).sum(1))[:, None]) @ rotation(size)
            for row, raw, unit in zip(rows[usable], matrix[usable] + 0.0, units):
                if label[row] is not None:
                    turned[row] = unit
                    same[row] = hashlib.md5(f"{label[row]}\0".encode() + raw.tobytes()).digest()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("label"), pa.array(same, pa.binary()),
             pa.array(turned, pa.list_(pa.float64()))], names=["row", "label", "same", "unit"])


def visits(units: np.ndarray, cuts: int, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it is the row's own cell) for vectors measured from the mean.

    A cell is named by the signs of the first ``cuts`` coordinates. Of two vectors in
    different cells the one in the lower cell visits the other: the coordinates that
    differ in sign alone cost no more than their distance.
    """
    home = ((units[:, :cuts] > 0) << np.arange(cuts)).sum(1).astype(np.int64)
    row, cell, spent = np.arange(len(units)), home, np.zeros(len(units))
    for bit in range(cuts):
        cost = spent + units[row, bit] ** 2
        near = cost <= share + SLACK
        row, cell, spent = (np.concatenate(p) for p in (
            (row, row[near]), (cell, cell[near] ^ (1 << bit)), (spent, cost[near])))
    keep = cell >= home[row]
    row, cell = row[keep], cell[keep]
    return row, cell, cell == home[row]


def _placed(cosine: float, cell_rows: int, with_vectors: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.array(batch.column("held").to_pylist(), float)
            cuts = np.ceil(np.log2(np.maximum(held / cell_rows, 1))).astype(int)
            for rows, units in _lists(batch.column("unit")):
                middle = np.array(batch.column("middle").take(pa.array(rows)).flatten()).reshape(units.shape)
                for number, (block, share) in enumerate(zip(blocks(units.shape[1]), shares(units.shape[1], cosine))):
                    for cut in np.unique(cuts[rows]):
                        some = np.flatnonzero(cuts[rows] == cut)
                        at, cell, home = visits((units - middle)[some, block],
                                                min(int(cut), block.stop - block.start), share)
                        found = batch.take(pa.array(rows[some][at]))
                        columns = [found.column("group"), pa.array(np.full(len(at), number, np.int32)),
                                   pa.array(cell), pa.array(home), found.column("node"), found.column("copies")]
                        names = ["group", "block", "cell", "home", "node", "copies"]
                        if with_vectors:
                            columns, names = columns + [found.column("unit")], names + ["unit"]
                        yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def _within(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` lie within a squared distance; the same in every task.

    Close calls are measured again term by term, since a matrix product may round
    differently from task to task.
    """
    far = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    near = far <= share
    i, j = np.nonzero(np.abs(far - share) < SLACK / 10)
    near[i, j] = ((a[i] - b[j]) ** 2).sum(1) <= share
    return near


def _linked(a: np.ndarray, b: np.ndarray, block: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows of a, rows of b, matrix of the links between them that this block is the first to find)."""
    parts, limits = blocks(a.shape[1]), shares(a.shape[1], cosine)
    near = _within(a[:, parts[block]], b[:, parts[block]], limits[block])
    i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    links = near[np.ix_(i, j)]
    if len(i):
        links &= a[i] @ b[j].T >= cosine
        for part, limit in zip(parts[:block], limits[:block]):
            if links.any():
                links &= ~_within(a[i][:, part], b[j][:, part], limit)
    return i, j, links


def _compared(cosine: float):
    """One tile of a cell: how many vectors each is linked to, and links enough to join what is linked."""
    def run(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        block, low, high = (key[i].as_py() for i in (1, 3, 4))
        node, copies, home, side = (np.array(tile.column(c)) for c in ("node", "copies", "home", "side"))
        units = tile.column("unit").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        if low == high:
            meet = [(home, home), (home, ~home)]
        else:
            meet = [(home & (side == low), side == high), (home & (side == high), ~home & (side == low))]
        count, group, joined = np.zeros(len(node)), np.arange(len(node)), []
        for first, second in meet:
            left, right = np.flatnonzero(first), np.flatnonzero(second)
            for x in range(0, len(left), STRIP):
                for y in range(x if first is second else 0, len(right), STRIP):
                    a, b = left[x:x + STRIP], right[y:y + STRIP]
                    i, j, links = _linked(units[a], units[b], block, cosine)
                    a, b = a[i], b[j]
                    if first is second and x == y:
                        links &= a[:, None] < b
                    if not links.any():
                        continue
                    count[a] += links @ copies[b].astype(float)
                    count[b] += copies[a].astype(float) @ links
                    for row in np.flatnonzero(links.any(1)):
                        others = np.unique(group[b[links[row]]])
                        others = others[others != group[a[row]]]
                        if len(others):
                            joined += [(node[a[row]], node[o]) for o in others]
                            group[np.isin(group, others)] = group[a[row]]
        some = np.flatnonzero(count)
        ends = np.array(joined, np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate([node[some], ends[:, 0]]),
            "b": pa.array([None] * len(some) + ends[:, 1].tolist(), pa.int64()),
            "n": pa.array(count[some].astype(np.int64).tolist() + [None] * len(ends), pa.int64())})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``.

    Rows of one label and one vector length link when their cosine similarity is at
    least ``cosine`` (above 0). ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the rows
    that bear it. A null label, a null, empty or zero vector, and one with a null or
    non-finite component link with nothing and keep their own id. Rows that share an
    id are vectors of their own; rows without one take part, but name no component
    and are not kept. Equal vectors are handled as one, whatever their number.
    """
    named = written(vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
        F.expr(f"if(exists(`{vector_col}`, x -> x is null), null, `{vector_col}`)").alias("vector"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    turned = written(named.mapInArrow(_turned, "row long, label string, same binary, unit array<double>"), "turned")
    row_keys = named.select("row", "id").join(turned.select("row", "same"), "row")
    nodes = written(turned.where("same is not null").groupBy("same").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit"))
        .withColumn("group", F.concat_ws(":", F.size("unit"), "label"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    middles = (nodes.select("group", F.posexplode("unit")).groupBy("group", "pos")
               .agg(F.avg("col").alias("mean"), F.count("*").alias("held")).groupBy("group")
               .agg(F.max("held").alias("held"), F.sort_array(F.collect_list(F.struct("pos", "mean"))).alias("m"))
               .select("group", "held", F.col("m.mean").alias("middle")))
    centred = written(nodes.select("group", "node", "copies", "unit").join(middles, "group"), "centred")

    schema = "group string, block int, cell long, home boolean, node long, copies long"
    cell = ["group", "block", "cell"]
    # A cell in this table holds more than TILE_ROWS rows, so it has at most one row for so many.
    crowded = (centred.mapInArrow(_placed(cosine, CELL_ROWS, False), schema).groupBy(*cell)
               .agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts")).where("parts > 1"))
    tiles = (centred.mapInArrow(_placed(cosine, CELL_ROWS, True), f"{schema}, unit array<double>")
             .join(F.broadcast(crowded), cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("side", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    found = written(tiles.groupBy(*cell, "low", "high").applyInArrow(_compared(cosine), "a long, b long, n long"),
                    "vector-links")

    counts = found.where("n is not null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    joined = connected_components(found.where("b is not null"), "a", "b")
    classes = written(nodes.select("node", "same", "copies").join(joined, "node", "left").join(counts, "node", "left")
                      .select("same", F.coalesce("component", "node").alias("component"),
                              (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-classes")
    rows = written(row_keys.join(classes, "same", "left"), "classed-rows")
    least = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return (rows.join(least, "component", "left")
            .withColumn("component_id", F.coalesce("least", "id"))
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))
