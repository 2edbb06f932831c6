"""Copy changes of the cohort: by gene, by how often they recur, and as matrices for a solver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.operators.coverage import runs_at_targets
from locusdepth.operators.intervals import SWEEP_BIN, bin_events, bin_of, bin_pieces, stitch_bins, union_intervals
from locusdepth.plans.cohort import pair_depth_runs, tumor_normal_pairs
from locusdepth.plans.sites import capture_pieces
from locusdepth.sources.vcf import read_variants

GENE = r"^(.*):([0-9]+)$"
WIDE_BIN = 1 << 24  # segments are few and long
CHANGE = 0.3


def catalogue_genes(vcf_lines: DataFrame) -> DataFrame:
    """contig (key), gene_id, symbol, start_pos, end_pos of every gene that catalogue records name.

    INFO entries ``GENEINFO=symbol:id`` may join several genes by ``|``; parts without a
    whole-number id are skipped. A gene spans all records that name it, and has the
    smallest of its symbols.
    """
    named = F.filter(F.split("info", ";", -1), lambda entry: entry.startswith("GENEINFO="))
    parts = F.flatten(F.transform(named, lambda entry: F.split(F.substr(entry, F.lit(10)), r"\|", -1)))
    return (read_variants(vcf_lines)
            .select(contig_key("contig").alias("contig"), "start_pos", "end_pos", F.explode(parts).alias("gene"))
            .select("*", F.regexp_extract("gene", GENE, 2).try_cast("bigint").alias("gene_id"),
                    F.regexp_extract("gene", GENE, 1).alias("symbol"))
            .where("gene_id is not null").groupBy("contig", "gene_id")
            .agg(F.min("symbol").alias("symbol"), F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos")))


def gene_log_ratios(reads: DataFrame, loci_lists: DataFrame, vcf_lines: DataFrame, specimens: DataFrame) -> DataFrame:
    """LogR of every catalogue gene in every paired tumor, relative to the tumor's whole.

    Depths are summed over the covered capture sites in the gene's span. Dividing by
    the pair's summed depths over all capture sites takes out how deeply each sample
    was sequenced, so an amplified gene stands out. Genes meet runs of constant depth
    in genome bins; no row per site is made. Columns: tumor_sample_id, contig, gene_id,
    symbol, sites, tumor_depth, normal_depth, log_r.
    """
    targets = capture_pieces(loci_lists)
    runs = (runs_at_targets(pair_depth_runs(reads, tumor_normal_pairs(specimens), targets), targets)
            .withColumn("bin", bin_of("start_pos", SWEEP_BIN)))
    length = F.col("end_pos") - F.col("start_pos")
    whole = runs.groupBy("tumor_sample_id").agg(F.sum(length * F.col("tumor_depth")).alias("whole_tumor"),
                                                F.sum(length * F.col("normal_depth")).alias("whole_normal"))
    spans = bin_pieces(catalogue_genes(vcf_lines), ["gene_id", "symbol"], SWEEP_BIN).withColumnsRenamed(
        {"start_pos": "from", "end_pos": "to"})
    shared = F.least("end_pos", "to") - F.greatest("start_pos", "from")
    per_gene = (runs.join(spans, ["contig", "bin"]).withColumn("shared", shared).where("shared > 0")
                .groupBy("tumor_sample_id", "contig", "gene_id", "symbol")
                .agg(F.sum("shared").alias("sites"), F.sum(F.expr("shared * tumor_depth")).alias("tumor_depth"),
                     F.sum(F.expr("shared * normal_depth")).alias("normal_depth")))
    relative = F.expr("try_divide(try_divide(tumor_depth, normal_depth), try_divide(whole_tumor, whole_normal))")
    log_r = F.when(F.col("normal_depth") > 0, F.when(F.col("tumor_depth") == 0, F.lit(float("-inf"))).otherwise(F.log2(relative)))
    return per_gene.join(whole, "tumor_sample_id").select(
        "tumor_sample_id", "contig", "gene_id", "symbol", "sites", "tumor_depth", "normal_depth", log_r.alias("log_r"))


def changed_segments(segments: DataFrame, least: float = CHANGE) -> DataFrame:
    """``segments`` at least ``least`` above or below their tumor's centre, with ``gained`` true or false.

    The centre is the smallest segment mean up to which at least half of the tumor's
    sites lie, so adding a constant to all LogR of a tumor changes nothing.
    """
    tumor = Window.partitionBy("tumor_sample_id")
    so_far = F.sum("sites").over(tumor.orderBy("mean_log_r"))  # equal means count together
    ranked = segments.withColumn("half", so_far * 2 >= F.sum("sites").over(tumor))
    away = F.col("mean_log_r") - F.min(F.when(F.col("half"), F.col("mean_log_r"))).over(tumor)
    return (ranked.withColumn("away", away).where(F.abs("away") >= least)
            .withColumn("gained", F.col("away") > 0).drop("half", "away"))


def recurrent_changes(segments: DataFrame, specimens: DataFrame) -> DataFrame:
    """Stretches of the genome with the number of patients whose tumors gained or lost them.

    Changes of a patient's tumors are merged first, so each patient counts once. Columns:
    contig, start_pos, end_pos, gained, lost; touching stretches differ in a number.
    """
    patients = tumor_normal_pairs(specimens).select("tumor_sample_id", "patient_id")
    changed = changed_segments(segments).join(patients, "tumor_sample_id")
    merged = union_intervals(changed, ["patient_id", "gained"], WIDE_BIN)
    count = lambda gained: F.sum(F.when(F.col("gained") == gained, F.col("delta")).otherwise(0))
    events = (bin_events(merged, ["gained"], WIDE_BIN).groupBy("contig", "bin", "pos")
              .agg(count(True).alias("g"), count(False).alias("l")).where("g != 0 or l != 0"))
    order = Window.partitionBy("contig", "bin").orderBy("pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = events.select(
        "contig", "bin", F.col("pos").alias("start_pos"), F.lead("pos").over(order).alias("end_pos"),
        F.struct(F.sum("g").over(so_far).alias("gained"), F.sum("l").over(so_far).alias("lost")).alias("patients"))
    return (stitch_bins(pieces.where("patients.gained + patients.lost > 0"), [], WIDE_BIN, by="patients")
            .select("contig", "start_pos", "end_pos", "patients.*"))


MATRICES = ("tumor_log_r", "normal_log_r", "tumor_baf", "normal_baf")


def copy_number_matrices(inputs: DataFrame) -> DataFrame:
    """Four matrices from the cohort's copy-number inputs: matrix, contig, pos, values.

    ``values`` has one entry for each tumor of ``inputs``, in order of their ids; it is
    NULL where the tumor has no row for the site. A site's row holds as many numbers as
    there are tumors, which the specimen manifest bounds.
    """
    tumors = inputs.select("tumor_sample_id").distinct().agg(F.sort_array(F.collect_list("tumor_sample_id")).alias("tumors"))
    sites = inputs.groupBy("contig", "pos").agg(F.map_from_entries(F.collect_list(
        F.struct("tumor_sample_id", F.struct(*MATRICES)))).alias("found"))
    rows = sites.crossJoin(F.broadcast(tumors))  # one row of ids
    matrix = lambda name: F.struct(F.lit(name).alias("matrix"), F.transform(
        "tumors", lambda tumor: F.try_element_at("found", tumor)[name]).alias("values"))
    return (rows.select("contig", "pos", F.explode(F.array(*map(matrix, MATRICES))).alias("m"))
            .select("m.matrix", "contig", "pos", "m.values"))
