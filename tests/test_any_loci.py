"""LogR at free loci, sex from reads, and reads with odd spans: hand-worked cases."""

from __future__ import annotations

import math
import os

import pytest

from builders import CONTIGS_SCHEMA, loci_df, read_row, reads_df, vcf_df
from locusdepth.plans import cohort, preprocess as pp
from locusdepth.plans.depth import reads_overlapping_loci
from locusdepth.plans.loci_ratios import genome_log_ratios, loci_log_ratios
from locusdepth.plans.sex import sex_from_reads

SPECIMENS = ("sample_id string, patient_id bigint, kind string, sex string, tissue string, "
             "collected_at timestamp, registered_at timestamp, bam_uri string")


def _specimen(sample, patient, kind, sex):
    return (sample, patient, kind, sex, None, None, None, None)


@pytest.fixture
def pair(spark):
    reads = reads_df(spark, [read_row("t", "chr1", 10, "4M"), read_row("t", "chr1", 12, "2M"),
                             read_row("n", "chr1", 13, "2M"), read_row("t", "chrM", 98, "5M"),
                             read_row("n", "chrU", 1, "3M")])
    contigs = spark.createDataFrame([("chr1", 1000, 0), ("chrM", 100, 1)], CONTIGS_SCHEMA)
    return reads, contigs


def test_log_ratios_over_the_genome_and_at_named_loci(spark, pair):
    reads, contigs = pair
    everywhere = [("1", 10, None, 1, 0), ("1", 11, None, 1, 0), ("1", 12, None, 2, 0), ("1", 13, 1.0, 2, 1),
                  ("1", 14, -math.inf, 0, 1), ("MT", 98, None, 1, 0), ("MT", 99, None, 1, 0)]
    assert [tuple(r) for r in genome_log_ratios(reads, contigs, "t", "n").collect()] == everywhere
    lists = (loci_df(spark, ["1:13-15, chr1:12-14", "chr1:9-2, chrZ:1-2, 1:5-2000"], "mine.txt")
             .union(loci_df(spark, ["MT"], "whole")))
    got = [tuple(r) for r in loci_log_ratios(reads, lists, contigs, "t", "n").collect()]
    assert got == [("mine.txt", *r) for r in everywhere[2:5]] + [("whole", *r) for r in everywhere[5:]]


def test_sex_from_depth_on_x_and_y(spark):
    loci = loci_df(spark, ["chr1:0-10,", "chrX:0-10,", "chrY:0-20,"])
    reads = reads_df(spark, [read_row("m", "chr1", 0, "10M"), read_row("m", "chrX", 5, "10M"), read_row("m", "chrY", 0, "10M"),
                             read_row("f", "chr1", 0, "10M"), read_row("f", "chrX", 0, "10M"), read_row("z", "chrX", 0, "5M")])
    specimens = spark.createDataFrame([_specimen("m", 1, "tumor", " m"), _specimen("f", 2, "normal", "M")], SPECIMENS)
    got = {r.sample_id: tuple(r)[1:] for r in sex_from_reads(reads, loci, specimens).collect()}
    assert got == {"m": (0.5, 0.5, "M", "M", True), "f": (1.0, 0.0, "F", "M", False), "z": (None, None, None, None, None)}


def test_patients_of_unknown_sex_keep_their_y_sites(spark):
    loci = loci_df(spark, ["chrY:5-6,"])
    reads = reads_df(spark, [read_row(s, "chrY", 5, "1M") for s in ("t1", "n1", "t2", "n2")])
    specimens = spark.createDataFrame([_specimen("t1", 1, "tumor", None), _specimen("n1", 1, "normal", None),
                                       _specimen("t2", 2, "tumor", "F"), _specimen("n2", 2, "normal", "F")], SPECIMENS)
    got = cohort.sex_adjusted_log_ratios(reads, loci, specimens).collect()
    assert [(r.tumor_sample_id, r.contig, r.log_r, r.adjusted_log_r) for r in got] == [("t1", "Y", 0.0, 0.0)]


def test_clipped_reads_touch_nothing_and_long_ones_all_they_span(spark):
    loci = loci_df(spark, ["chr1:100-110,", "chr1:60000000-60000010,"])
    reads = reads_df(spark, [read_row("s", "chr1", 105, "10S", name="clipped"), read_row("s", "chr1", 109, "5M", name="edge"),
                             read_row("s", "chr1", 110, "5M", name="after"),
                             read_row("s", "chr1", 9000, "5M59999990N5M", name="long")])
    assert sorted(r.read_name for r in reads_overlapping_loci(reads, loci).collect()) == ["edge", "long"]


def test_restarts_finish_what_is_missing(spark, pair, scratch):
    reads, contigs = pair
    lines = vcf_df(spark, ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "1\t14\t.\tA\tG\t.\t.\tRS=1",
                           "1\t12\t.\tA\tG\t.\t.\tGENEINFO=HINT3", "1\t9\tcut"])
    run = lambda: pp.preprocess(spark, lines, reads, contigs, scratch, "t", "n")
    first = run()
    assert first.rows == 1 and [r.pos for r in first.log_ratios.collect()] == [13]
    with pytest.raises(FileExistsError):
        run()
    for lost in (first.output, first.catalogue.quarantine, first.catalogue.filtered_text, first.catalogue.loci_file):
        os.remove(os.path.join(lost, "_SUCCESS"))  # as a run leaves it that dies while writing
        if lost != first.output:
            os.remove(os.path.join(first.output, "_SUCCESS"))
        assert run().rows == 1 and all(pp.is_complete(spark, p) for p in (lost, first.output))
    flagged = pp.build_loci_file(spark, lines, scratch, match="flag")
    assert not flagged.reused and spark.read.text(flagged.loci_file).count() == 2


def test_preprocess_without_a_catalogue(spark, pair, scratch):
    reads, contigs = pair

    def positions(name, **loci):
        found = pp.preprocess(spark, None, reads, contigs, os.path.join(scratch, name), "t", "n", **loci)
        return [(r.contig, r.pos) for r in found.log_ratios.collect()]

    lists = loci_df(spark, ["1:13-15, chr1:12-14"], "mine.txt").union(loci_df(spark, ["MT, 1:13-14"], "more"))
    assert positions("loci", loci_lists=lists) == [("1", 12), ("1", 13), ("1", 14), ("MT", 98), ("MT", 99)]
    assert positions("genome") == [("1", p) for p in range(10, 15)] + [("MT", 98), ("MT", 99)]
