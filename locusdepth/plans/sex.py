"""Sex of each sample from its read depth on X and Y, next to the recorded one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.operators.intervals import SWEEP_BIN, bin_pieces
from locusdepth.plans.depth import capture_targets
from locusdepth.sources.alignments import aligned_intervals

MALE_Y_RATIO = 0.1


def sex_from_reads(reads: DataFrame, loci_lists: DataFrame, specimens: DataFrame) -> DataFrame:
    """sample_id, x_ratio, y_ratio, read_sex, recorded_sex, agrees of every sample with alignment rows.

    The ratios compare the mean depth over capture sites on X and on Y with that
    on contigs 1 to 22. Summed depth is the summed overlap of reads and targets,
    so no row per site is made. A ratio without sites or autosomal depth is NULL.
    """
    part = (F.when(F.col("contig").isin("X", "Y"), F.col("contig"))
            .when(F.col("contig").isin(*map(str, range(1, 23))), "autosomes"))
    targets = capture_targets(loci_lists).withColumn("part", part).where("part is not null")
    sites = targets.agg(*(F.sum(F.when(F.col("part") == p, F.col("end_pos") - F.col("start_pos"))).alias(f"sites_{n}")
                          for p, n in (("autosomes", "a"), ("X", "x"), ("Y", "y"))))
    pieces = bin_pieces(targets, ["part"], SWEEP_BIN).withColumnsRenamed({"start_pos": "from", "end_pos": "to"})
    read_pieces = bin_pieces(aligned_intervals(reads), ["sample_id"], SWEEP_BIN)
    shared = F.least("end_pos", "to") - F.greatest("start_pos", "from")
    met = read_pieces.join(pieces, ["contig", "bin"]).where(shared > 0)
    depth = met.groupBy("sample_id").agg(*(F.sum(F.when(F.col("part") == p, shared)).alias(f"depth_{n}")
                                           for p, n in (("autosomes", "a"), ("X", "x"), ("Y", "y"))))
    mean = lambda n: F.try_divide(F.coalesce(f"depth_{n}", F.lit(0)), F.col(f"sites_{n}"))
    recorded = F.upper(F.regexp_replace("sex", r"^\s+|\s+$", ""))
    manifest = specimens.select("sample_id", F.when(recorded.isin("F", "M"), recorded).alias("recorded_sex"))
    # The site totals are a single row.
    return (reads.select("sample_id").distinct().join(depth, "sample_id", "left").crossJoin(F.broadcast(sites))
            .select("sample_id", F.try_divide(mean("x"), mean("a")).alias("x_ratio"),
                    F.try_divide(mean("y"), mean("a")).alias("y_ratio"))
            .withColumn("read_sex", F.when(F.col("y_ratio") >= MALE_Y_RATIO, "M").when(F.col("y_ratio") < MALE_Y_RATIO, "F"))
            .join(manifest, "sample_id", "left")
            .withColumn("agrees", F.col("read_sex") == F.col("recorded_sex")))
