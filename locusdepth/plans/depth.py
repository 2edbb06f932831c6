"""Coverage analyses over all samples: pileups, depth, runs, base counts, targets."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.functions.cigar import MATCH_OPS, reference_span
from locusdepth.functions.contigs import contig_key
from locusdepth.operators.coverage import runs_at_targets, sample_site_depth
from locusdepth.operators.intervals import (
    SWEEP_BIN, bin_of, bin_pieces, bin_set, coverage_runs, covered_pieces, depth_pieces,
)
from locusdepth.operators.pileup import base_at_site, block_site_join, counting_tasks, overlap_join, read_blocks
from locusdepth.plans.sites import capture_pieces, capture_sites, capture_targets
from locusdepth.sources.alignments import aligned_intervals, is_aligned


def pileup(reads: DataFrame, loci_lists: DataFrame) -> DataFrame:
    """Each capture site with each read row covering it (repeats kept).

    Columns: sample_id, read_name, flag, read_start, contig, pos.
    """
    iv = aligned_intervals(reads, "read_name", "flag")
    pairs = overlap_join(iv, capture_sites(loci_lists))
    return pairs.select("sample_id", "read_name", "flag",
                        F.col("start_pos").alias("read_start"), "contig", "pos")


def site_depth(reads: DataFrame, loci_lists: DataFrame) -> DataFrame:
    """Depth >= 1 of every sample at every capture site: sample_id, contig, pos, depth."""
    return sample_site_depth(aligned_intervals(reads), capture_pieces(loci_lists))


def coverage_runs_by_sample(reads: DataFrame) -> DataFrame:
    """Whole-genome runs of constant depth >= 1 per sample and contig as written."""
    iv = aligned_intervals(reads, key_contigs=False)
    return coverage_runs(iv, ["sample_id"]).select("sample_id", "contig", "start_pos",
                                                   "end_pos", "depth")


def pileup_base_counts(reads: DataFrame, loci_lists: DataFrame) -> DataFrame:
    """Per sample and capture site: reads showing A, C, G, T, N, and deletions.

    Only M/=/X and D blocks are joined: N (skipped) blocks count nowhere.
    """
    blocks = read_blocks(reads, ops=[*MATCH_OPS, "D"])
    pairs = (block_site_join(blocks, capture_sites(loci_lists), counting_tasks(reads))
             .withColumn("base", base_at_site()))
    counts = {b.lower(): F.count_if(F.col("base") == b) for b in "ACGTN"}
    counts["del"] = F.count_if(F.col("op") == "D")
    out = (pairs.groupBy("contig", "bin", "pos", "sample_id")
           .agg(*[c.alias(k) for k, c in counts.items()]))
    positive = None
    for k in counts:
        positive = (F.col(k) > 0) if positive is None else (positive | (F.col(k) > 0))
    return out.where(positive).select("sample_id", "contig", "pos", *counts.keys())


SAMPLE_BROADCAST_ROWS = 200_000


def _samples(reads: DataFrame) -> DataFrame:
    return reads.select("sample_id").distinct()


def target_coverage(reads: DataFrame, loci_lists: DataFrame) -> DataFrame:
    """Per sample and merged capture target: bases, covered bases and mean depth.

    Depth runs and targets are both cut at sweep bins, so they meet in an
    equi-join on (contig, bin); a target's summed depth is the summed overlap
    x depth of the runs inside it. Every sample gets a row for every target:
    the sample list (bounded by the specimen manifest) is broadcast against
    the targets to give the zero rows.
    """
    targets = capture_targets(loci_lists)
    tpieces = bin_pieces(targets.select("contig", F.col("start_pos").alias("t_start"),
                                        F.col("end_pos").alias("t_end"),
                                        "start_pos", "end_pos"),
                         ["t_start", "t_end"], SWEEP_BIN)
    tp = tpieces.select("contig", "bin", "t_start", "t_end",
                        F.col("start_pos").alias("p_start"), F.col("end_pos").alias("p_end"))
    pieces = depth_pieces(aligned_intervals(reads), ["sample_id"], bins=bin_set(tpieces))
    j = pieces.join(tp, ["contig", "bin"]).where(
        (F.col("start_pos") < F.col("p_end")) & (F.col("end_pos") > F.col("p_start")))
    overlap = F.least("end_pos", "p_end") - F.greatest("start_pos", "p_start")
    sums = (j.groupBy("sample_id", "contig", "t_start", "t_end")
            .agg(F.sum(overlap).alias("covered"), F.sum(overlap * F.col("depth")).alias("depth_sum")))
    samples = _samples(reads)
    # The sample list is a dimension (one row per sequenced specimen); it is
    # broadcast against the targets only once its measured size allows.
    if samples.count() <= SAMPLE_BROADCAST_ROWS:
        samples = F.broadcast(samples)
    grid = targets.crossJoin(samples)
    g = grid.select("sample_id", "contig", F.col("start_pos").alias("t_start"),
                    F.col("end_pos").alias("t_end"))
    out = g.join(sums, ["sample_id", "contig", "t_start", "t_end"], "left")
    bases = F.col("t_end") - F.col("t_start")
    return out.select("sample_id", "contig", F.col("t_start").alias("start_pos"),
                      F.col("t_end").alias("end_pos"), bases.cast("bigint").alias("bases"),
                      F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
                      (F.coalesce("depth_sum", F.lit(0)) / bases).cast("double")
                      .alias("mean_depth"))


def depth_quantiles(reads: DataFrame, loci_lists: DataFrame,
                    quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Per sample depth percentiles over all capture sites, zeros included.

    Computed exactly from a per-sample depth histogram, in which each run of equal
    depth counts with its length, so no row per site is made. The histogram has one
    row per distinct depth value, so the ranking window is small whatever the
    number of sites. Columns: sample_id, p10, p50, p90 (for the default
    quantiles).
    """
    targets = capture_pieces(loci_lists)
    bases = F.sum(F.col("end_pos") - F.col("start_pos"))
    n_sites = targets.agg(bases.alias("n")).first()["n"] or 0
    runs = runs_at_targets(depth_pieces(aligned_intervals(reads), ["sample_id"], bins=bin_set(targets)), targets)
    hist = runs.groupBy("sample_id", F.col("depth").cast("bigint").alias("depth")).agg(bases.alias("n"))
    covered = hist.groupBy("sample_id").agg(F.sum("n").alias("covered"))
    zeros = (_samples(reads).join(covered, "sample_id", "left")
             .select("sample_id", F.lit(0).cast("bigint").alias("depth"),
                     (F.lit(n_sites) - F.coalesce("covered", F.lit(0))).alias("n")))
    full = hist.unionByName(zeros).where(F.col("n") > 0)
    w = Window.partitionBy("sample_id").orderBy("depth")
    ranked = (full.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)))
              .withColumn("total", F.sum("n").over(Window.partitionBy("sample_id"))))
    aggs = []
    for q in quantiles:
        target = F.greatest(F.ceil(F.col("total") * F.lit(q)), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("depth")))
                    .cast("bigint").alias(f"p{int(round(q * 100))}"))
    return ranked.groupBy("sample_id").agg(*aggs)


def covered_bases(reads: DataFrame) -> DataFrame:
    """Distinct genome bases each sample covers (contig as written): sample_id, covered_bases.

    The union of each sample's read intervals is found by the bin sweep; its
    per-bin stretches tile the union, so their lengths sum to the exact count
    at the cost of one shuffle of two events per read.
    """
    iv = aligned_intervals(reads, key_contigs=False)
    u = covered_pieces(iv, ["sample_id"])
    return u.groupBy("sample_id").agg(
        F.sum(F.col("end_pos") - F.col("start_pos")).cast("bigint").alias("covered_bases"))


def reads_overlapping_loci(reads: DataFrame, loci_lists: DataFrame,
                           bin_size: int = SWEEP_BIN) -> DataFrame:
    """Alignment rows (all columns, repeats kept) touching at least one capture base.

    A read is keyed by the bin in which it starts, with bins of the smallest of
    five sizes that its aligned span fits in, so it reaches one bin further at
    most. Merged target pieces are listed under their own and the previous bin
    of every size, ten rows each however long the longest read is, and a
    left-semi join keeps each read row once. Reads that cover no base, such as
    fully clipped ones, touch nothing.
    """
    end = F.col("start_pos") + reference_span("cigar")
    sizes = [bin_size * 16 ** level for level in range(5)]
    span = F.col("_end") - F.col("start_pos")
    fits = F.lit(sizes[-1])
    for size in reversed(sizes[:-1]):
        fits = F.when(span <= size, size).otherwise(fits)
    keyed = (reads.where(is_aligned()).withColumn("_end", end).where("_end > start_pos")
             .withColumn("_contig", contig_key("contig")).withColumn("_size", fits)
             .withColumn("_bin", F.floor(F.col("start_pos") / F.col("_size")).cast("bigint")))
    pieces = bin_pieces(capture_targets(loci_lists), [], bin_size)
    under = F.array(*(F.struct(F.lit(size).alias("size"), (bin_of("start_pos", size) - back).alias("bin"))
                      for size in sizes for back in (0, 1)))
    listed = pieces.select(F.col("contig").alias("_contig"), F.col("start_pos").alias("_p_start"),
                           F.col("end_pos").alias("_p_end"), F.explode(under).alias("_at"))
    cond = ((keyed["_contig"] == listed["_contig"]) & (keyed["_size"] == listed["_at.size"])
            & (keyed["_bin"] == listed["_at.bin"])
            & (listed["_p_start"] < keyed["_end"]) & (listed["_p_end"] > keyed["start_pos"]))
    hit = keyed.join(listed, cond, "left_semi")
    return hit.select(*reads.columns)
