"""LogR at any loci, or over the whole genome, from runs of constant depth.

The pair's reads become runs of constant tumor and normal depth within genome
bins. Loci are cut at the same bins and joined with the runs as intervals, so
single bases first appear in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusdepth.functions.contigs import contig_key, genome_order
from locusdepth.functions.ratios import log_ratio
from locusdepth.operators.intervals import SWEEP_BIN, bin_events, bin_set, covered_pieces
from locusdepth.plans.loci import resolved_loci
from locusdepth.sources.alignments import aligned_intervals


def paired_depth_runs(reads: DataFrame, tumor: str, normal: str | None, bin_size: int = SWEEP_BIN,
                      bins: DataFrame | None = None) -> DataFrame:
    """Runs covered by either sample: contig, bin, start_pos, end_pos, tumor_depth, normal_depth.

    ``bins`` limits them to a set made by :func:`locusdepth.operators.intervals.bin_set`.
    The two samples may be the same; ``normal=None`` leaves normal_depth at 0.
    """
    s = F.col("sample_id")
    wanted = [tumor] if normal is None else [tumor, normal]
    events = (bin_events(aligned_intervals(reads).where(s.isin(*wanted)), ["sample_id"], bin_size, bins)
              .groupBy("contig", "bin", "pos")
              .agg(F.sum(F.when(s == tumor, F.col("delta")).otherwise(0)).alias("t"),
                   F.sum(F.when(s == F.lit(normal), F.col("delta")).otherwise(0)).alias("n")))
    order = Window.partitionBy("contig", "bin").orderBy("pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.select("contig", "bin", F.col("pos").alias("start_pos"), F.lead("pos").over(order).alias("end_pos"),
                          F.sum("t").over(so_far).cast("bigint").alias("tumor_depth"),
                          F.sum("n").over(so_far).cast("bigint").alias("normal_depth"))
            .where("tumor_depth + normal_depth > 0"))


def _bases(runs: DataFrame, keys: list[str]) -> DataFrame:
    return (runs.where("end_pos > start_pos")
            .select(*keys, "contig", F.explode(F.sequence("start_pos", F.col("end_pos") - 1)).alias("pos"),
                    log_ratio("tumor_depth", "normal_depth").alias("log_r"), "tumor_depth", "normal_depth")
            .orderBy(*keys, *genome_order("contig", "pos")))


def genome_log_ratios(reads: DataFrame, contigs: DataFrame, tumor: str, normal: str) -> DataFrame:
    """LogR and depths at every covered base of the dictionary's contigs, in genome order."""
    # The contig dictionary is a fixed-size header table, safe to broadcast.
    known = F.broadcast(contigs.groupBy(contig_key("contig").alias("contig")).agg(F.max("contig_length").alias("length")))
    runs = (paired_depth_runs(reads, tumor, normal).join(known, "contig")
            .withColumn("start_pos", F.greatest("start_pos", F.lit(0))).withColumn("end_pos", F.least("end_pos", "length")))
    return _bases(runs, [])


def loci_log_ratios(reads: DataFrame, loci_lists: DataFrame, contigs: DataFrame, tumor: str, normal: str) -> DataFrame:
    """LogR and depths at the covered bases of every loci list, whatever its name, in genome order per list.

    A bare contig name is the whole contig. Malformed items, unknown contigs and
    ends past the contig are left out; :func:`locusdepth.plans.loci.loci_rejections` lists them.
    """
    loci = resolved_loci(loci_lists, contigs).withColumn("contig", contig_key("contig"))
    targets = covered_pieces(loci, ["list_name"]).withColumnsRenamed({"start_pos": "from", "end_pos": "to"})
    met = (targets.join(paired_depth_runs(reads, tumor, normal, bins=bin_set(targets)), ["contig", "bin"])
           .where((F.col("from") < F.col("end_pos")) & (F.col("to") > F.col("start_pos")))
           .withColumn("start_pos", F.greatest("start_pos", "from")).withColumn("end_pos", F.least("end_pos", "to")))
    return _bases(met, ["list_name"])
