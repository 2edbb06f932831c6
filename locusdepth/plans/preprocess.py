"""File-to-file runs: catalogue to a loci file, then depth and LogR at those loci.

Outputs are reused on a rerun when they are complete (their ``_SUCCESS``
marker exists) unless ``refresh`` is asked, so an interrupted run restarts
without redoing finished steps. What an interrupted run left unfinished is
renamed, never deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.functions.ratios import log_ratio
from locusdepth.functions.text import locus_label
from locusdepth.operators.coverage import run_bases, runs_at_targets
from locusdepth.operators.intervals import bin_set, covered_pieces
from locusdepth.operators.order import genome_sorted
from locusdepth.plans.loci_ratios import genome_log_ratios, loci_log_ratios, paired_depth_runs
from locusdepth.session import fresh_dir
from locusdepth.sinks.text import write_lines_by_file, write_log_ratios, write_single_file
from locusdepth.sources.loci import read_loci
from locusdepth.sources.vcf import (
    drop_intronic, drop_intronic_flag, read_variants, rejected_records,
)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark output folder was fully committed (has ``_SUCCESS``)."""
    filesystem, marker = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(filesystem.exists(marker))


def needs_writing(spark: SparkSession, path: str, refresh: bool = False) -> bool:
    """False for a complete output; otherwise ``path`` is free to write afterwards.

    An unfinished output, or one to refresh, moves to ``<path>.replaced-<id>``.
    """
    if is_complete(spark, path) and not refresh:
        return False
    filesystem, old = _hadoop_path(spark, path)
    if filesystem.exists(old):
        aside = _hadoop_path(spark, f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")[1]
        if not filesystem.rename(old, aside):
            raise OSError(f"cannot rename the unfinished output {path}")
    return True


@dataclass
class CatalogueOutputs:
    filtered_text: str
    filtered_table: str
    quarantine: str
    loci_file: str
    reused: bool


def build_loci_file(spark: SparkSession, vcf_lines: DataFrame, out_dir: str,
                    refresh: bool = False, match: str = "substring",
                    prefiltered: bool = False) -> CatalogueOutputs:
    """Write the filtered catalogue, the quarantine and the loci file under ``out_dir``.

    ``match="substring"`` drops every line containing ``INT``;
    ``match="flag"`` drops only records whose INFO has the ``INT`` flag;
    ``prefiltered`` takes the catalogue as already filtered.

    * ``filtered_catalogue/file_name=<f>/``: kept lines, in line order.
    * ``filtered_catalogue.parquet``: the same lines with their keys, reused on reruns.
    * ``quarantine.parquet``: records with fewer than eight fields.
    * ``loci.txt/``: one ``<contig>:<start>-<end>,`` line per record allele, one part file.

    Each output is reused or written by its own completion marker. The default
    filter writes into ``out_dir`` itself, the others into a folder of their own there.
    """
    kind = "prefiltered" if prefiltered else match
    base = out_dir.rstrip("/") + ("" if kind == "substring" else f"/{kind}")
    out = CatalogueOutputs(f"{base}/filtered_catalogue", f"{base}/filtered_catalogue.parquet",
                           f"{base}/quarantine.parquet", f"{base}/loci.txt", False)
    if needs_writing(spark, out.filtered_table, refresh):
        kept = (vcf_lines if prefiltered
                else drop_intronic_flag(vcf_lines) if match == "flag"
                else drop_intronic(vcf_lines))
        kept.write.parquet(out.filtered_table)
    kept = spark.read.parquet(out.filtered_table)
    if needs_writing(spark, out.filtered_text, refresh):
        write_lines_by_file(kept, out.filtered_text)
    if needs_writing(spark, out.quarantine, refresh):
        rejected_records(vcf_lines).write.parquet(out.quarantine)
    out.reused = not needs_writing(spark, out.loci_file, refresh)
    if not out.reused:
        labels = read_variants(kept).select(
            "file_name", "line_no", "alt",
            locus_label("contig", "start_pos", "end_pos").alias("value"))
        write_single_file(labels, out.loci_file, ["file_name", "line_no", "alt"])
    return out


def read_loci_file(spark: SparkSession, path: str) -> DataFrame:
    """Intervals of a written loci file: contig (as written), start_pos, end_pos."""
    lines = spark.read.text(path).select(F.lit("loci").alias("list_name"),
                                         F.lit(0).cast("bigint").alias("line_no"), "value")
    return read_loci(lines).where(F.col("end_pos").isNotNull()).select(
        "contig", "start_pos", "end_pos")


@dataclass
class PreprocessResult:
    catalogue: CatalogueOutputs | None
    output: str
    rows: int
    log_ratios: DataFrame


def _at_catalogue(reads: DataFrame, contigs: DataFrame, loci_file: str, tumor: str, normal: str) -> DataFrame:
    loci = read_loci_file(reads.sparkSession, loci_file).withColumn("contig", contig_key("contig"))
    # The contig dictionary is a fixed-size header table, safe to broadcast.
    known = F.broadcast(contigs.select(contig_key("contig").alias("contig")).distinct())
    targets = covered_pieces(loci.join(known, "contig", "left_semi"), [])
    runs = paired_depth_runs(reads, tumor, normal, bins=bin_set(targets))
    return (run_bases(runs_at_targets(runs, targets))
            .withColumn("log_r", log_ratio("tumor_depth", "normal_depth")))


def preprocess(spark: SparkSession, vcf_lines: DataFrame | None, reads: DataFrame,
               contigs: DataFrame, out_dir: str, tumor: str, normal: str,
               refresh: bool = False, match: str = "substring",
               prefiltered: bool = False, one_based: bool = False,
               loci_lists: DataFrame | None = None) -> PreprocessResult:
    """Catalogue -> loci file -> tumor/normal depth and LogR, written sorted as text.

    Without a catalogue (``vcf_lines=None``) LogR is computed at the bases of
    ``loci_lists``, each base once, or over the whole genome without those either.

    Loci on contigs absent from the dictionary are ignored. The text output
    ``logR_tumor_normal_depth.txt`` must not exist yet, unless an interrupted run
    left it unfinished. The result is computed once, kept in the shared
    checkpoint folder, and both written and returned from there.
    """
    if vcf_lines is not None and loci_lists is not None:
        raise ValueError("give a catalogue or loci lists, not both")
    output = f"{out_dir.rstrip('/')}/logR_tumor_normal_depth.txt"
    if not needs_writing(spark, output):
        raise FileExistsError(f"{output} is complete already")
    cat = None
    if vcf_lines is not None:
        cat = build_loci_file(spark, vcf_lines, out_dir, refresh, match, prefiltered)
        d = _at_catalogue(reads, contigs, cat.loci_file, tumor, normal)
    elif loci_lists is not None:
        d = loci_log_ratios(reads, loci_lists.withColumn("list_name", F.lit("loci")), contigs, tumor, normal)
    else:
        d = genome_log_ratios(reads, contigs, tumor, normal)
    table = fresh_dir(spark, "log-ratios")
    d.select("contig", "pos", "log_r", "tumor_depth", "normal_depth").write.parquet(table)
    result = genome_sorted(spark.read.parquet(table))
    rows = write_log_ratios(result, output, one_based=one_based)
    return PreprocessResult(cat, output, rows, result)
