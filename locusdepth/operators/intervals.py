"""Interval operators on 0-based, half-open ``[start_pos, end_pos)`` ranges.

All of them are sweeps over genome bins: an interval is cut at bin edges,
each piece emits ``+1`` at its start and ``-1`` at its end, and a running
sum ordered by position inside ``(keys, contig, bin)`` gives the depth.
Events are first summed per position (combined on the map side), so a
window partition holds at most one row per position of its bin whatever the
depth, and a hot sample, contig or amplified locus is spread over as many
tasks as it has bins. Runs cut at bin edges are stitched
back together afterwards by a window over the edge pieces only, whose
number is bounded by the genome length divided by the bin size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.functions.contigs import chrom_rank, contig_key

SWEEP_BIN = 4096

_UNBOUNDED_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def bin_of(pos, bin_size: int) -> Column:
    c = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(c / F.lit(bin_size)).cast("bigint")


def bins_spanned(start="start_pos", end="end_pos", bin_size: int = SWEEP_BIN) -> Column:
    """Array of the bins a non-empty interval touches."""
    return F.sequence(bin_of(start, bin_size), bin_of(F.col(end) - 1, bin_size))


def bin_pieces(intervals: DataFrame, keys: list[str], bin_size: int) -> DataFrame:
    """Cut non-empty intervals at bin edges: keys, contig, bin, start_pos, end_pos.

    Empty intervals produce no bins. The test sits inside the explode rather
    than in a filter before it, so an end computed from the CIGAR is
    evaluated once per row instead of once for the filter and once more.
    """
    b = F.col("bin")
    spanned = F.when(F.col("end_pos") > F.col("start_pos"), bins_spanned(bin_size=bin_size))
    return (intervals
            .select(*keys, "contig", "start_pos", "end_pos", F.explode(spanned).alias("bin"))
            .select(*keys, "contig", "bin",
                    F.greatest("start_pos", b * bin_size).alias("start_pos"),
                    F.least("end_pos", (b + 1) * bin_size).alias("end_pos")))


def bin_set(pieces: DataFrame) -> DataFrame:
    """The bins of ``pieces`` (contig, bin) as a compact set: contig, word, bits.

    A row stands for 64 neighbouring bins and has a bit for each.
    """
    bit = F.expr("shiftleft(1L, cast(bin & 63 as int))")
    return pieces.groupBy("contig", F.shiftright("bin", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def within_bins(pieces: DataFrame, bins: DataFrame) -> DataFrame:
    """The rows of ``pieces`` whose bin is in a set made by :func:`bin_set`.

    The set is broadcast: it holds at most one row for every 64 bins of the genome,
    about 12,000 for a human one, whatever the number of targets or reads.
    """
    wanted = F.broadcast(bins.select(F.col("contig").alias("_contig"), "word", "bits"))
    return pieces.join(wanted, (F.col("contig") == F.col("_contig")) & (F.shiftright("bin", 6) == F.col("word"))
                       & F.expr("shiftrightunsigned(bits, cast(bin & 63 as int)) & 1 = 1"), "left_semi")


def base_set(intervals: DataFrame, bin_size: int = SWEEP_BIN) -> DataFrame:
    """The bases that intervals cover as one bitmap per genome bin: contig, bin, words.

    ``words`` maps a stretch of 64 bases to its bits; :func:`in_base_set` looks a base
    up. No row per base is made, however long the intervals. ``bin_size`` is a
    multiple of 64.
    """
    first, last = [F.pmod(F.col(c), F.lit(64)).cast("int") for c in ("start_pos", "last_pos")]
    bits = F.call_function("shiftleft", F.lit(-1).cast("long"), first).bitwiseAND(
        F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), F.lit(63) - last))
    words = (bin_pieces(intervals, [], 64).withColumn("last_pos", F.col("end_pos") - 1)
             .groupBy("contig", F.col("bin").alias("word")).agg(F.bit_or(bits).alias("bits")))
    return (words.groupBy("contig", bin_of("word", bin_size // 64).alias("bin"))
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))


def in_base_set(pos: str = "pos", words: str = "words") -> Column:
    """Whether a base is in the bitmap of its bin; a missing bitmap holds none."""
    bits = F.col(words)[bin_of(pos, 64)]
    bit = F.call_function("shiftrightunsigned", bits, F.pmod(F.col(pos), F.lit(64)).cast("int"))
    return F.coalesce(bit.bitwiseAND(F.lit(1).cast("long")) == 1, F.lit(False))


def bin_events(intervals: DataFrame, keys: list[str], bin_size: int = SWEEP_BIN,
               bins: DataFrame | None = None) -> DataFrame:
    """+1/-1 events of the bin pieces: keys, contig, bin, pos, delta.

    With ``bins``, a set made by :func:`bin_set`, pieces elsewhere are dropped where
    the intervals are read, before anything is shuffled.
    """
    pieces = bin_pieces(intervals, keys, bin_size)
    if bins is not None:
        pieces = within_bins(pieces, bins)
    ev = F.explode(F.array(
        F.struct(F.col("start_pos").alias("pos"), F.lit(1).alias("delta")),
        F.struct(F.col("end_pos").alias("pos"), F.lit(-1).alias("delta"))))
    return (pieces.select(*keys, "contig", "bin", ev.alias("e"))
            .select(*keys, "contig", "bin", "e.pos", "e.delta"))


def _change_points(intervals: DataFrame, keys: list[str], bin_size: int,
                   bins: DataFrame | None = None) -> DataFrame:
    # Events are summed per position before the window shuffle, combined on the
    # map side, so a window partition holds at most 2 x bin_size rows however
    # deep the coverage of its bin.
    part = [*keys, "contig", "bin"]
    return (bin_events(intervals, keys, bin_size, bins)
            .groupBy(*part, "pos").agg(F.sum("delta").alias("delta"))
            .where(F.col("delta") != 0))


def depth_pieces(intervals: DataFrame, keys: list[str], bin_size: int = SWEEP_BIN,
                 bins: DataFrame | None = None) -> DataFrame:
    """Runs of constant depth >= 1 inside each bin: keys, contig, bin, start_pos, end_pos, depth.

    ``bins`` limits them to a set made by :func:`bin_set`.
    """
    return _runs_between(_change_points(intervals, keys, bin_size, bins), [*keys, "contig", "bin"])


def _runs_between(changes: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("pos")
    return (changes.select(*part, F.col("pos").alias("start_pos"),
                           F.lead("pos").over(w).alias("end_pos"),
                           F.sum("delta").over(w.rowsBetween(*_UNBOUNDED_TO_HERE)).alias("depth"))
            .where(F.col("depth") > 0))


def summed_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Depth of overlapping runs added up, as :func:`depth_pieces` gives it for all their reads.

    ``pieces`` are runs inside bins: keys, contig, bin, start_pos, end_pos, depth. Only
    their ends are grouped, however many bases they span.
    """
    part = [*keys, "contig", "bin"]
    ends = F.explode(F.array(F.struct(F.col("start_pos").alias("pos"), F.col("depth").alias("delta")),
                             F.struct(F.col("end_pos").alias("pos"), (-F.col("depth")).alias("delta"))))
    changes = (pieces.select(*part, ends.alias("e")).groupBy(*part, F.col("e.pos").alias("pos"))
               .agg(F.sum("e.delta").alias("delta")).where(F.col("delta") != 0))
    return _runs_between(changes, part)


def covered_pieces(intervals: DataFrame, keys: list[str], bin_size: int = SWEEP_BIN) -> DataFrame:
    """Maximal covered stretches inside each bin: keys, contig, bin, start_pos, end_pos."""
    part = [*keys, "contig", "bin"]
    w = Window.partitionBy(*part).orderBy("pos")
    depth = F.sum("delta").over(w.rowsBetween(*_UNBOUNDED_TO_HERE))
    marked = (_change_points(intervals, keys, bin_size)
              .select(*part, "pos", depth.alias("depth"))
              .select(*part, "pos", "depth",
                      F.coalesce(F.lag("depth").over(w), F.lit(0)).alias("before")))
    edges = marked.where(((F.col("before") == 0) & (F.col("depth") > 0)) | (F.col("depth") == 0))
    return (edges.select(*part, "pos", "depth", F.lead("pos").over(w).alias("next_pos"))
            .where(F.col("depth") > 0)
            .select(*part, F.col("pos").alias("start_pos"), F.col("next_pos").alias("end_pos")))


def stitch_bins(pieces: DataFrame, keys: list[str], bin_size: int,
                by: str | None = None) -> DataFrame:
    """Join pieces that continue across bin edges into maximal runs.

    Pieces touching a bin edge are chained when one ends where the next starts
    (and, with ``by``, carry the same value of that column). Only edge pieces
    enter the window, at most two per bin.
    """
    lo, hi = F.col("bin") * bin_size, (F.col("bin") + 1) * bin_size
    at_edge = (F.col("start_pos") == lo) | (F.col("end_pos") == hi)
    extra = [by] if by else []
    cols = [*keys, "contig", "start_pos", "end_pos", *extra]
    inner = pieces.where(~at_edge).select(*cols)
    w = Window.partitionBy(*keys, "contig").orderBy("start_pos")
    breaks = F.lag("end_pos").over(w).isNull() | (F.lag("end_pos").over(w) != F.col("start_pos"))
    if by:
        breaks = breaks | (F.lag(by).over(w) != F.col(by))
    chained = (pieces.where(at_edge).select(*cols)
               .withColumn("chain", F.sum(F.when(breaks, 1).otherwise(0))
                           .over(w.rowsBetween(*_UNBOUNDED_TO_HERE)))
               .groupBy(*keys, "contig", "chain")
               .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"),
                    *([F.first(by).alias(by)] if by else []))
               .select(*cols))
    return inner.unionByName(chained)


def coverage_runs(intervals: DataFrame, keys: list[str], bin_size: int = SWEEP_BIN) -> DataFrame:
    """Maximal runs of equal depth >= 1: keys, contig, start_pos, end_pos, depth."""
    return stitch_bins(depth_pieces(intervals, keys, bin_size), keys, bin_size, by="depth")


def union_intervals(intervals: DataFrame, keys: list[str],
                    bin_size: int = SWEEP_BIN) -> DataFrame:
    """Union per keys and contig: overlapping and touching intervals merge, empty ones vanish."""
    return stitch_bins(covered_pieces(intervals, keys, bin_size), keys, bin_size)


def expand_bases(intervals: DataFrame, keys: list[str], bin_size: int = SWEEP_BIN) -> DataFrame:
    """Every distinct base of the intervals per keys and contig: keys, contig, pos.

    Bases are produced from the per-bin stretches, so a whole-contig interval
    is spread over its bins rather than exploded by one task.
    """
    return (covered_pieces(intervals, keys, bin_size)
            .select(*keys, "contig",
                    F.explode(F.sequence("start_pos", F.col("end_pos") - 1)).alias("pos")))


def contig_dictionary(contigs: DataFrame) -> DataFrame:
    """contig, contig_length, contig_key, rank (the dictionary with genome order)."""
    key = contig_key("contig")
    return contigs.select("contig", "contig_length", key.alias("contig_key"),
                          chrom_rank(key).alias("rank"))


def _dictionary_by_key(contigs: DataFrame) -> DataFrame:
    # The contig dictionary is a fixed-size header table, safe to broadcast.
    return F.broadcast(contigs.select(contig_key("contig").alias("key"),
                                      F.col("contig").alias("dict_contig"), "contig_length"))


def resolve_checked(items: DataFrame, contigs: DataFrame) -> DataFrame:
    """Items joined to the dictionary with a rejection reason (NULL when valid)."""
    j = (items.withColumn("key", contig_key("contig"))
         .join(_dictionary_by_key(contigs), "key", "left"))
    end = F.coalesce(F.col("end_pos"), F.col("contig_length"))
    reason = (F.when(F.col("dict_contig").isNull(), F.lit("unknown contig"))
              .when(end > F.col("contig_length"), F.lit("past end")))
    return j.select("list_name", "line_no", "item_no", F.col("contig").alias("name"),
                    F.col("dict_contig").alias("contig"), "start_pos",
                    end.alias("end_pos"), reason.alias("reason"))


def resolve_loci(items: DataFrame, contigs: DataFrame) -> DataFrame:
    """Items bound to the dictionary: dictionary name; bare names become whole contigs."""
    return (resolve_checked(items, contigs).where(F.col("reason").isNull())
            .select("list_name", "line_no", "item_no", "contig", "start_pos", "end_pos"))
