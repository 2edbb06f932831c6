"""Point variants that the reads of tumors show, compared with the patients' normals.

Most bases of the genome show no variant, so reads are first compared with the
genome, a stretch at a time, and only differing bases become rows. Sites where a
tumor has enough of them are then counted in full, in tumors and normals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.cigar import MATCH_OPS
from locusdepth.operators.intervals import SWEEP_BIN
from locusdepth.operators.pileup import (PAIR_BIN, base_at_site, block_site_join, cut_to_bins, read_blocks,
                                         site_keys)
from locusdepth.plans.cohort import tumor_normal_pairs
from locusdepth.plans.reference import bases_at, genome_pieces
from locusdepth.session import fresh_dir
from locusdepth.sources.alignments import is_aligned, primary_filter

BASES = ("A", "C", "G", "T")


def _distinct_reads(reads: DataFrame) -> DataFrame:
    """Primary aligned reads with bases; rows equal in every column count once.

    Columns that are not needed later are compared by a 64-bit hash, so names and
    qualities are not shuffled.
    """
    needed = ["sample_id", "flag", "contig", "start_pos", "cigar", "seq"]
    rest = [x for c in reads.columns if c not in needed for x in (F.col(c), F.col(c).isNull())]
    return (reads.where(is_aligned() & primary_filter() & F.col("seq").isNotNull())
            .select(*needed, F.xxhash64(*rest).alias("others")).distinct())


def _differing_sites(blocks: DataFrame, ref_chunks: DataFrame, tumors: DataFrame, min_reads: int) -> DataFrame:
    """Sites (contig, pos) where ``min_reads`` reads of a tumor show one base that the genome doesn't."""
    pieces = cut_to_bins(cut_to_bins(blocks, SWEEP_BIN), PAIR_BIN)
    start, end = F.greatest("start_pos", "g_start"), F.least("end_pos", "g_end")

    def shared(text: str, text_start: str):
        return F.upper(F.col(text).substr((start - F.col(text_start) + 1).cast("int"), (end - start).cast("int")))

    pairs = (pieces.join(genome_pieces(ref_chunks, PAIR_BIN).hint("merge"), ["contig", "bin"]).where(end > start)
             .select("sample_id", "contig", "bin", start.alias("start"), shared("bases", "start_pos").alias("read"),
                     shared("genome", "g_start").alias("genome"))
             .where("read != genome"))
    at = F.filter(F.sequence(F.lit(1), F.length("read")),
                  lambda i: F.col("read").substr(i, F.lit(1)) != F.col("genome").substr(i, F.lit(1)))
    differing = (pairs.select("*", F.explode(at).alias("i"))
                 .select("sample_id", "contig", "bin", (F.col("start") + F.col("i") - 1).alias("pos"),
                         F.col("read").substr(F.col("i"), F.lit(1)).alias("base"))
                 .where(F.col("base").isin(*BASES)))
    often = (differing.groupBy(*site_keys(differing), "sample_id", "base").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_reads))
    return often.join(tumors, "sample_id", "left_semi").select("contig", "pos").distinct()


def tumor_variants(reads: DataFrame, ref_chunks: DataFrame, specimens: DataFrame, min_reads: int = 3,
                   min_percent: int = 10, min_normal_depth: int = 8) -> DataFrame:
    """Bases other than the genome's that a tumor's reads show, with the normal's counts and a status.

    A variant needs ``min_reads`` reads and ``min_percent`` per cent of the tumor's
    reads at the site. It is ``inherited`` if the normal shows it too, in a read or
    more and the same share; else ``new`` if the normal has ``min_normal_depth`` reads
    there, and ``undecided`` below that or without a normal. Only primary reads
    that are no duplicates and pass quality checks count, and of them only A, C, G
    and T; sites where the genome has none of these are left out. The reads' aligned
    blocks are written to the shared folder once, as both steps read them.
    Columns: tumor_sample_id, contig (key), pos, ref, alt, tumor_alt, tumor_depth,
    normal_alt, normal_depth, status.
    """
    pairs = tumor_normal_pairs(specimens)
    path = fresh_dir(reads.sparkSession, "distinct-blocks")
    read_blocks(_distinct_reads(reads), ops=MATCH_OPS).write.parquet(path)
    blocks = reads.sparkSession.read.parquet(path)
    tumors = pairs.select(F.col("tumor_sample_id").alias("sample_id"))
    sites = (bases_at(_differing_sites(blocks, ref_chunks, tumors, min_reads), ref_chunks)
             .groupBy("contig", "pos").agg(F.upper(F.max("base")).alias("ref")).where(F.col("ref").isin(*BASES)))

    shown = block_site_join(blocks, sites).withColumn("base", base_at_site())
    counts = shown.groupBy(*site_keys(shown), "ref", "sample_id").agg(
        *[F.count_if(F.col("base") == b).alias(b) for b in BASES])
    roles = pairs.select("tumor_sample_id", F.explode(F.array(
        F.struct(F.col("tumor_sample_id").alias("sample_id"), F.lit(True).alias("is_tumor")),
        F.struct(F.col("normal_sample_id").alias("sample_id"), F.lit(False).alias("is_tumor")))).alias("r")
    ).select("tumor_sample_id", "r.*")

    def of(side: bool, base: str):
        return F.sum(F.when(F.col("is_tumor") == side, F.col(base)).otherwise(0))

    both = counts.join(roles, "sample_id").groupBy("tumor_sample_id", "contig", "pos", "ref").agg(
        *[of(side, b).alias(f"{name}_{b}") for side, name in ((True, "t"), (False, "n")) for b in BASES])
    alts = F.explode(F.array(*[F.struct(F.lit(b).alias("alt"), F.col(f"t_{b}").alias("tumor_alt"),
                                        F.col(f"n_{b}").alias("normal_alt")) for b in BASES]))
    depths = [sum((F.col(f"{side}_{b}") for b in BASES), F.lit(0)).cast("bigint").alias(name)
              for side, name in (("t", "tumor_depth"), ("n", "normal_depth"))]

    def share(side: str):
        return 100 * F.col(f"{side}_alt") >= min_percent * F.col(f"{side}_depth")

    status = (F.when((F.col("normal_alt") >= 1) & share("normal"), "inherited")
              .when(F.col("normal_depth") >= min_normal_depth, "new").otherwise("undecided"))
    return (both.select("tumor_sample_id", "contig", "pos", "ref", *depths, alts.alias("a"))
            .select("tumor_sample_id", "contig", "pos", "ref", "a.alt", "a.tumor_alt", "tumor_depth",
                    "a.normal_alt", "normal_depth")
            .where((F.col("alt") != F.col("ref")) & (F.col("tumor_alt") >= min_reads) & share("tumor"))
            .withColumn("status", status))
