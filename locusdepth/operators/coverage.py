"""Read depth at sites by a sweep line, without forming read x site pairs.

Depth at a site is the number of reads with ``start_pos <= pos < end_pos``:
the +1 events at or before the site minus the -1 events at or before it.
Reads are cut at bin edges (see :mod:`locusdepth.operators.intervals`),
their events and the site markers are summed per position, and a running
sum over each bin reads the depth off at each marker. Cost is two events per
read (fewer after map-side combining) plus one row per site, instead of one
row per covered base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.operators.intervals import SWEEP_BIN, bin_events, bin_of, bin_set, depth_pieces


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def paired_site_depth(reads: DataFrame, sites: DataFrame, tumor: str, normal: str | None,
                      bin_size: int = SWEEP_BIN, bins: DataFrame | None = None,
                      keep_bin: bool = False) -> DataFrame:
    """Depth of two samples at each site: contig, pos, tumor_depth, normal_depth.

    ``reads`` are aligned intervals (sample_id, contig, start_pos, end_pos),
    ``sites`` rows (contig, pos), repeats allowed. Only sites covered by at
    least one read of either sample are returned. The two samples may be the
    same; ``normal=None`` leaves normal_depth at 0.

    Read events and site markers are summed per position first (combined on
    the map side, which also removes repeated sites); the running sums then
    run over at most one row per position of a bin. Reads far from every site are
    left out before the shuffle; ``bins``, the set of the sites' bins, is made from
    the sites unless the caller has a cheaper source for it. ``keep_bin`` keeps the
    column ``bin``: rows are partitioned by (contig, bin), so joins on them need no shuffle.
    """
    wanted = [tumor] if normal is None else [tumor, normal]
    s = F.col("sample_id")
    if bins is None:
        bins = bin_set(sites.select("contig", bin_of("pos", bin_size).alias("bin")))
    ev = (bin_events(reads.where(s.isin(*wanted)), ["sample_id"], bin_size, bins)
          .select("contig", "bin", "pos",
                  F.when(s == tumor, F.col("delta")).otherwise(0).alias("dt"),
                  F.when(s == F.lit(normal), F.col("delta")).otherwise(0).alias("dn"),
                  F.lit(False).alias("site")))
    marks = sites.select("contig", bin_of("pos", bin_size).alias("bin"), "pos",
                         F.lit(0).alias("dt"), F.lit(0).alias("dn"), F.lit(True).alias("site"))
    per_pos = (ev.unionByName(marks).groupBy("contig", "bin", "pos")
               .agg(F.sum("dt").alias("dt"), F.sum("dn").alias("dn"),
                    F.max("site").alias("site")))
    w = _running(Window.partitionBy("contig", "bin").orderBy("pos"))
    swept = per_pos.select("contig", "bin", "pos", "site",
                           F.sum("dt").over(w).cast("bigint").alias("tumor_depth"),
                           F.sum("dn").over(w).cast("bigint").alias("normal_depth"))
    return (swept.where(F.col("site") & ((F.col("tumor_depth") + F.col("normal_depth")) > 0))
            .select("contig", *["bin"] * keep_bin, "pos", "tumor_depth", "normal_depth"))


def runs_at_targets(runs: DataFrame, targets: DataFrame, keep_bin: bool = False) -> DataFrame:
    """The parts of depth runs that lie on targets; both have contig, bin, start_pos, end_pos.

    Runs and targets are cut at the same bins, so an equi-join on (contig, bin)
    meets every overlap once and no row per site is made. Other columns of both sides
    are carried, so targets may be runs themselves. ``keep_bin`` keeps the
    column ``bin``: rows are partitioned by (contig, bin), so joins on them need no shuffle.
    """
    cut = targets.withColumnsRenamed({"start_pos": "_from", "end_pos": "_to"})
    return (runs.join(cut, ["contig", "bin"])
            .where((F.col("_from") < F.col("end_pos")) & (F.col("_to") > F.col("start_pos")))
            .withColumn("start_pos", F.greatest("start_pos", "_from"))
            .withColumn("end_pos", F.least("end_pos", "_to")).drop("_from", "_to", *["bin"] * (not keep_bin)))


def run_bases(runs: DataFrame) -> DataFrame:
    """One row per base of each run, ``pos`` in place of start_pos and end_pos."""
    return (runs.withColumn("pos", F.explode(F.sequence("start_pos", F.col("end_pos") - 1)))
            .drop("start_pos", "end_pos"))


def sample_target_runs(reads: DataFrame, targets: DataFrame, bin_size: int = SWEEP_BIN) -> DataFrame:
    """Runs of constant depth >= 1 of every sample on the targets: sample_id, contig, start_pos, end_pos, depth.

    ``targets`` are distinct per-bin stretches (contig, bin, start_pos, end_pos),
    as :func:`locusdepth.operators.intervals.covered_pieces` makes them for the same
    ``bin_size``. Reads in bins without a target are not shuffled.
    """
    runs = runs_at_targets(depth_pieces(reads, ["sample_id"], bin_size, bin_set(targets)), targets)
    return runs.select("sample_id", "contig", "start_pos", "end_pos", F.col("depth").cast("bigint").alias("depth"))


def sample_site_depth(reads: DataFrame, targets: DataFrame, bin_size: int = SWEEP_BIN) -> DataFrame:
    """Depth >= 1 of every sample at each base of the targets: sample_id, contig, pos, depth.

    The bases of :func:`sample_target_runs`, expanded after the last shuffle.
    """
    return run_bases(sample_target_runs(reads, targets, bin_size)).select("sample_id", "contig", "pos", "depth")
