"""Mixing sources to target weights by pivotal rounding of copy numbers.

Each source gets a target share of all words. Its documents then need, say,
1.3 copies each, which must become whole numbers. Two documents at a time trade
their fractions: one gives words and the other takes as many, in a random
direction chosen so that expectations stay, until one fraction is 0 or 1. The
other goes on to the next trade. Bounded groups trade first, and what each has
left over trades again one level up, as a reduction tree. A source so misses
its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusdepth.llm.store import written

GROUP = 64
BROADCAST_SOURCES = 100_000
REPEATS = 1000  # rows with one key that may trade in one group
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 ... and share
    the total by weight. A target above ``most`` times its source's size is cut to
    that and the excess shared among the others: with sources in order of the level
    at which they fill up, the common level follows from two running sums. The
    table holds one row a source, the only rows that meet in one task.
    """
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
              .withColumn("full_at", F.lit(float(most)) * F.col("source_size") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    shared = ranked.select(
        "*", F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("source_size").over(below) * most, F.lit(0)).alias("filled"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("left"))
    level = shared.withColumn("level", (F.col("total") - F.col("filled")) / F.col("left"))
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    return level.select("source", "source_size", F.least(
        F.lit(float(most)) * F.col("source_size"),
        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def _trade(held: Column, row: Column, seed: int) -> Column:
    """One step of a group's fold: the row still open trades words with the next one.

    Moving words from one to the other keeps their sum. Of the two moves that make
    a fraction 0 or 1, the shorter one is the likelier, so expectations stay.
    """
    a, b = held["open"], row
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    drawn = uniform(a["key"], b["key"], F.lit(seed))

    def moved(r: Column, words: Column) -> Column:
        part = r["part"] + words / r["size"]
        part = F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)
        return F.struct(r["size"].alias("size"), r["key"].alias("key"), r["id"].alias("id"), part.alias("part"))

    def put(pair: Column) -> Column:
        a_done = pair[0]["part"].isin(0.0, 1.0)
        return F.struct(F.concat(held["done"], F.array(F.when(a_done, pair[0]).otherwise(pair[1]))).alias("done"),
                        F.when(a_done, pair[1]).otherwise(pair[0]).alias("open"))

    # A one-element transform names a value, so that it is computed once.
    words = F.array(F.when(drawn * (up + down) < down, up).otherwise(-down))
    pairs = F.transform(words, lambda w: F.array(moved(a, w), moved(b, -w)))
    return F.transform(pairs, put)[0]


def uniform(*keys: Column) -> Column:
    """A number from 0 to 1 (excluded) that the keys alone decide."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2**53))


def _by_source(rows: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """``rows`` with the columns of a table of ``count`` sources, which is broadcast while that is small.

    A shuffle on the source would put all rows of a large one into one task.
    """
    return rows.join(F.broadcast(sources) if count <= BROADCAST_SOURCES else sources, "source")


def round_parts(rows: DataFrame, seed: int = 0) -> DataFrame:
    """(source, size, id, part) with ``part`` rounded to 0 or 1.

    ``rows`` has (source, size, key, id, part) with ``0 < part < 1`` and ``size > 0``;
    source is not null, and the 64-bit ``key`` decides groups and draws, so reruns
    agree. For each source the sum of ``size * part`` changes by less than the size
    of one row, usually a small one, since large rows trade first. A level trades in
    groups of about 64 rows and leaves one of each to the next, so that a billion
    rows take five levels. Each is written to the shared folder.
    """
    settled = []
    while True:
        groups = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        most, sources = groups.agg(F.max("groups"), F.count("*")).first()
        grouped = (_by_source(rows, groups, sources)
                   .groupBy("source", F.pmod(F.xxhash64("key", F.lit(len(settled))), "groups").alias("group"))
                   .agg(F.sort_array(F.collect_list(F.struct("size", "key", "id", "part")), asc=False).alias("rows")))
        start = F.struct(F.slice("rows", 1, 0).alias("done"), F.col("rows")[0].alias("open"))
        folded = written(grouped.select("source", F.aggregate(
            F.slice("rows", F.lit(2), F.size("rows")), start, lambda held, row: _trade(held, row, seed)).alias("held")),
            "rounded")
        settled.append(folded.select("source", F.explode("held.done").alias("row")).select("source", "row.*"))
        rows = folded.select("source", "held.open.*")
        if most is None or most <= 1:
            break
    last = rows.withColumn("part", F.when(uniform(F.col("key"), F.lit(seed)) < F.col("part"), 1.0).otherwise(0.0))
    for level in settled:
        last = last.unionByName(level)
    return last.select("source", "size", "id", "part")


def _apart(rows: DataFrame) -> DataFrame:
    """``rows`` (row, key, ...) with keys of their own for rows whose key is very frequent.

    Equal rows would otherwise all trade in one group. They are numbered, those of each
    writing task apart, and the number joins the key; which row gets which number makes
    no difference. The table of frequent keys has at most one row for every 1,000 of
    ``rows``.
    """
    frequent = rows.groupBy("key").count().where(F.col("count") > REPEATS).select("key", F.lit(True).alias("frequent"))
    marked = rows.join(F.broadcast(frequent), "key", "left").withColumn("task", F.shiftright("row", 33))
    equal = marked.where("frequent")
    before = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = equal.groupBy("key", "task").count().select(
        "key", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.row_number().over(Window.partitionBy("key", "task").orderBy("row"))
    numbered = equal.join(starts, ["key", "task"]).withColumn("key", F.xxhash64("key", number))
    return marked.where("frequent is null").select(*rows.columns).unionByName(numbered.select(*rows.columns))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most: int = 3, seed: int = 0, key_cols: list[str] | None = None) -> DataFrame:
    """(id, size, source_size, target, copies) of every row: how often the mix takes it.

    Size counts words; a null text has none. Each row is taken ``target /
    source_size`` times, rounded down or up, never more than ``most`` times, and the
    words taken of a source come within one row of its target. Wordless rows are
    taken the whole number of times. A null source is a source of its own. The values
    of ``key_cols``, by default id, source and text, decide which rows are rounded up.
    """
    sized = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(*(key_cols or [id_col, source_col, text_col])).alias("key"),
        F.monotonically_increasing_id().alias("row")), "sized")
    targets = source_targets(sized.select("source", "size"), most)
    targets = written(targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source"), "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")), "targets")
    sources = targets.count()
    named = _apart(sized).drop("row").withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")))
    rated = (_by_source(named, targets.select("source", "rate"), sources)
             .withColumn("part", F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0)))
    rounded = round_parts(rated.where("part > 0").select("source", "size", "key", "id", "part"), seed)
    whole = rated.where("part = 0").select("source", "size", "id", "part")
    return (_by_source(whole.unionByName(rounded), targets, sources)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.floor("rate") + F.col("part")).cast("int").alias("copies")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             most: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as :func:`mix_sources` takes it.

    Rows are told apart by a number written with them, so those that share an id or
    have none are each taken with their own text.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    taken = (mix_sources(rows, "_row", text_col, source_col, most, seed, [id_col, source_col, text_col])
             .where("copies > 0").select("_row", F.col("copies").alias("_copies")))
    return (rows.join(taken, "_row").withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
