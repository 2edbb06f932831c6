"""Small cases whose answers are worked out by hand."""

from __future__ import annotations

import math


from builders import loci_df, read_row, reads_df, vcf_df
from locusdepth.functions.cigar import reference_span
from locusdepth.functions.contigs import strip_chr
from locusdepth.plans import alleles, log_ratios as lr
from locusdepth.plans.depth import pileup_base_counts
from locusdepth.sources import vcf

T, N = "tumor", "normal"


def _pair(spark):
    rows = [read_row(T, "chr1", 10, "4M"), read_row(T, "chr1", 11, "2M"),
            read_row(T, "chr1", 12, "1M"), read_row(N, "chr1", 11, "4M"),
            read_row(N, "chr1", 12, "2M")]
    return reads_df(spark, rows), loci_df(spark, ["chr1:10-16,"])


def test_depth_and_log_ratio(spark):
    reads, loci = _pair(spark)
    got = [tuple(r) for r in lr.tumor_log_ratios(reads, loci, T, N).collect()]
    assert [(c, p, t, n) for c, p, _, t, n in got] == [
        ("1", 10, 1, 0), ("1", 11, 2, 1), ("1", 12, 3, 2), ("1", 13, 1, 2), ("1", 14, 0, 1)]
    logs = [r[2] for r in got]
    assert logs[0] is None and logs[1] == 1.0 and math.isclose(logs[2], 0.5849625007211562)
    assert logs[3] == -1.0 and logs[4] == float("-inf")


def test_integer_ratio(spark):
    reads, loci = _pair(spark)
    logs = [r.log_r for r in lr.tumor_log_ratios(reads, loci, T, N, integer_ratio=True).collect()]
    assert logs[0] is None and logs[1] == 1.0 and logs[2] == 0.0
    assert logs[3] == float("-inf") and logs[4] == float("-inf")


def test_as_shipped_uses_tumor_twice(spark):
    reads, loci = _pair(spark)
    got = [tuple(r) for r in lr.log_ratios_as_shipped(reads, loci, T).collect()]
    assert got == [("1", 10, 0.0, 1, 1), ("1", 11, 0.0, 2, 2), ("1", 12, 0.0, 3, 3),
                   ("1", 13, 0.0, 1, 1)]


def test_text_lines(spark):
    reads, loci = _pair(spark)
    lines = [r.line for r in lr.log_ratio_lines(reads, loci, T, N).collect()]
    assert lines == ["chr1:10\tNA\t1.0\t0.0", "chr1:11\t1.0\t2.0\t1.0",
                     "chr1:12\t0.5849625007211562\t3.0\t2.0", "chr1:13\t-1.0\t1.0\t2.0",
                     "chr1:14\t-Infinity\t0.0\t1.0"]


def test_intron_filters(spark):
    lines = ["##INFO=<ID=INT,Number=0,Type=Flag>", "##INFO=<ID=RS,Number=1,Type=Integer>",
             "1\t10\trs1\tA\tG\t.\t.\tRS=1", "1\t20\trs2\tA\tG\t.\t.\tRS=2;INT",
             "1\t30\trs3\tA\tG\t.\t.\tRS=3;GENEINFO=HINT1"]
    df = vcf_df(spark, lines)
    kept = [r.line_no for r in vcf.drop_intronic(df).orderBy("line_no").collect()]
    kept_flag = [r.line_no for r in vcf.drop_intronic_flag(df).orderBy("line_no").collect()]
    assert kept == [2, 3]
    assert kept_flag == [1, 2, 3, 5]


def test_variant_rows(spark):
    lines = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "1\t10177\t.\tA\tC,G\t.\t.\tRS=1\r",
             "1\t500\trs9\tACG\tA\t.\t.\tRS=9", "1\t7\trs7\tA", ""]
    rows = vcf.read_variants(vcf_df(spark, lines)).orderBy("line_no", "alt").collect()
    assert [(r.line_no, r.start_pos, r.end_pos, r.id, r.alt, r.info) for r in rows] == [
        (2, 10176, 10177, None, "C", "RS=1"), (2, 10176, 10177, None, "G", "RS=1"),
        (3, 499, 502, "rs9", "A", "RS=9")]
    assert [r.line_no for r in vcf.rejected_records(vcf_df(spark, lines)).collect()] == [4]


def test_strip_prefix(spark):
    df = spark.createDataFrame([("chr1",), ("1",), ("Chr1",), ("chrchr1",)], "c string")
    assert [r[0] for r in df.select(strip_chr("c")).collect()] == ["1", "1", "Chr1", "chr1"]


def test_aligned_span(spark):
    df = spark.createDataFrame([("5S10M2D3I4N6=1X",), ("61H40M",), ("7S94M",)], "c string")
    assert [r[0] for r in df.select(reference_span("c")).collect()] == [23, 40, 94]


def test_loci_merge_and_reject(spark):
    from locusdepth.plans.loci import loci_rejections, merge_loci
    contigs = spark.createDataFrame([("chr20", 64000000, 0), ("chrM", 16571, 1)],
                                    "contig string, contig_length bigint, contig_index int")
    loci = loci_df(spark, ["20:100-110,\t20:300-300, ", "", "  20:110-200", "chrM, 7:5-9, 20:9-3,",
                           "20:1O-20, chr20: \t63999999-64000001"], "review_000_00")
    merged = sorted(tuple(r) for r in merge_loci(loci, contigs).collect())
    assert merged == [("review_000_00", "chr20", 100, 200), ("review_000_00", "chrM", 0, 16571)]
    reasons = sorted((r.text, r.reason) for r in loci_rejections(loci, contigs).collect())
    assert reasons == [("20:1O-20", "malformed"), ("20:9-3", "malformed"),
                       ("7", "unknown contig"), ("chr20", "past end")]


def test_base_counts_walk_cigar(spark):
    from locusdepth.plans.depth import pileup_base_counts
    # Made-up read: 2 soft-clipped bases, 3 aligned, a 2-base deletion, 1 insertion, 2 aligned.
    reads = reads_df(spark, [read_row("s", "chr1", 100, "2S3M2D1I2M", seq="ggACGtCA")])
    loci = loci_df(spark, ["chr1:100-108,"])
    got = sorted((r.pos, r.a, r.c, r.g, r.t, r.n, r.d) for r in
                 pileup_base_counts(reads, loci).withColumnRenamed("del", "d").collect())
    assert got == [(100, 1, 0, 0, 0, 0, 0), (101, 0, 1, 0, 0, 0, 0), (102, 0, 0, 1, 0, 0, 0),
                   (103, 0, 0, 0, 0, 0, 1), (104, 0, 0, 0, 0, 0, 1), (105, 0, 1, 0, 0, 0, 0),
                   (106, 1, 0, 0, 0, 0, 0)]


def test_sex_adjustment(spark):
    from locusdepth.plans.cohort import sex_adjusted_log_ratios
    # Made-up cohort: a male and a female patient, each with a tumor and a normal.
    specimens = spark.createDataFrame(
        [("M-T", 1, "tumor", "M"), ("M-N", 1, " Normal", None), ("F-T", 2, "TUMOR", "F"),
         ("F-N", 2, "normal", "F")], "sample_id string, patient_id bigint, kind string, sex string")
    reads = reads_df(spark, [read_row(s, c, 10, "1M") for s in ("M-T", "M-N", "F-T", "F-N")
                             for c in ("chr1", "chrX", "chrY")])
    loci = loci_df(spark, ["chr1:10-11,chrX:10-11,chrY:10-11"])
    got = {(r.tumor_sample_id, r.contig): (r.sex, r.log_r, r.adjusted_log_r)
           for r in sex_adjusted_log_ratios(reads, loci, specimens).collect()}
    assert got == {("M-T", "1"): ("M", 0.0, 0.0), ("M-T", "X"): ("M", 0.0, -1.0),
                   ("M-T", "Y"): ("M", 0.0, -1.0), ("F-T", "1"): ("F", 0.0, 0.0),
                   ("F-T", "X"): ("F", 0.0, 0.0)}


def test_loci_item_grammar(spark):
    from locusdepth.sources.loci import read_loci, rejected_loci
    # Made-up loci lines covering the accepted and rejected item shapes.
    lines = ["chr1:00100-0200, :5-9, chr1:-5-10, chr1:1-2-3, chrM", "\t1:7-7,,, x y:1-2 ,",
             "chr1:99999999999999999999-1"]
    df = loci_df(spark, lines, "review_000_01")
    ok = sorted((r.line_no, r.item_no, r.contig, r.start_pos, r.end_pos)
                for r in read_loci(df).collect())
    assert ok == [(1, 1, "chr1", 100, 200), (1, 5, "chrM", 0, None), (2, 1, "1", 7, 7),
                  (2, 2, "x y", 1, 2)]
    bad = sorted((r.line_no, r.item_no, r.text) for r in rejected_loci(df).collect())
    assert bad == [(1, 2, ":5-9"), (1, 3, "chr1:-5-10"), (1, 4, "chr1:1-2-3"),
                   (3, 1, "chr1:99999999999999999999-1")]


def test_catalogue_record_shapes(spark):
    # Made-up catalogue lines: CR line ends, a short record, an empty line, a header.
    lines = ["##x=INT", "#CHROM\tPOS", "X\t10\trs1\tAC\tA,ACC\t.\t.\tRS=1;INT\r", "Y\t5\t.\tG",
             "", "MT\t3\t.\tt\tc\t.\t.\tGENEINFO=HINT3"]
    df = vcf_df(spark, lines)
    rows = sorted((r.line_no, r.contig, r.start_pos, r.end_pos, r.alt, r.info)
                  for r in vcf.read_variants(df).collect())
    assert rows == [(3, "X", 9, 11, "A", "RS=1;INT"), (3, "X", 9, 11, "ACC", "RS=1;INT"),
                    (6, "MT", 2, 3, "c", "GENEINFO=HINT3")]
    assert [r.line_no for r in vcf.drop_intronic(df).orderBy("line_no").collect()] == [2, 4, 5]
    assert [r.line_no for r in vcf.drop_intronic_flag(df).orderBy("line_no").collect()] == [
        1, 2, 4, 5, 6]


def test_target_coverage_grid(spark):
    from locusdepth.plans.depth import target_coverage
    # Made-up reads: sample "s" covers part of the first target; "u" has only an unmapped row.
    reads = reads_df(spark, [read_row("s", "chr1", 10, "5M"), read_row("s", "chr1", 12, "2M"),
                             read_row("u", None, None, None, flag=4)])
    loci = loci_df(spark, ["chr1:10-20,chr1:20-30,chr2:0-4"])
    got = sorted((r.sample_id, r.contig, r.start_pos, r.end_pos, r.bases, r.covered, r.mean_depth)
                 for r in target_coverage(reads, loci).collect())
    assert got == [("s", "1", 10, 30, 20, 5, 0.35), ("s", "2", 0, 4, 4, 0, 0.0),
                   ("u", "1", 10, 30, 20, 0, 0.0), ("u", "2", 0, 4, 4, 0, 0.0)]


def test_base_counts_skip_and_match_ops(spark):
    from locusdepth.plans.depth import pileup_base_counts
    # Made-up read: 2 matched (=), a 3-base skip (N) that counts nowhere, 1 mismatch (X).
    reads = reads_df(spark, [read_row("s", "chr1", 100, "2=3N1X", seq="ACn")])
    loci = loci_df(spark, ["chr1:100-107,"])
    got = sorted((r.pos, r.a, r.c, r.n, r["del"]) for r in pileup_base_counts(reads, loci).collect())
    assert got == [(100, 1, 0, 0, 0), (101, 0, 1, 0, 0), (105, 0, 0, 1, 0)]


def test_alignment_validity(spark):
    from locusdepth.sources.alignments import read_alignments, rejected_alignments
    # Made-up rows: valid, zero-length op, unknown op, SEQ shorter than the CIGAR says, no CIGAR.
    rows = [read_row("s", "chr1", 5, "3M2S", seq="ACGTA", name="ok"),
            read_row("s", "chr1", 5, "0M3M", seq="ACG", name="zero"),
            read_row("s", "chr1", 5, "3Q", seq="ACG", name="op"),
            read_row("s", "chr1", 5, "4M", seq="ACG", name="short"),
            read_row("s", None, None, None, seq="ACG", flag=4, name="unmapped")]
    df = reads_df(spark, rows)
    ok = {(r.read_name, r.end_pos, r.aligned) for r in read_alignments(df).collect()}
    assert ok == {("ok", 8, True), ("unmapped", None, False)}
    bad = {(r.read_name, r.reason) for r in rejected_alignments(df).collect()}
    assert bad == {("zero", "malformed cigar"), ("op", "malformed cigar"),
                   ("short", "seq length differs from cigar")}


def _counts(spark, reads, loci):
    return {(r.sample_id, r.pos): (r.a, r.c, r.g, r.t, r["del"])
            for r in pileup_base_counts(reads, loci_df(spark, loci)).collect()}


def test_base_counts_of_long_reads_and_a_deep_locus(spark):
    long = "ACGT" * 30_000
    rows = [read_row("long", "1", 3, "60000M2D60000M", seq=long)] * 2
    deep = reads_df(spark, [read_row("deep", "1", 100, "2M", seq="GT")]).crossJoin(spark.range(200_000)).drop("id")
    reads = reads_df(spark, rows).unionByName(deep)
    want = {("long", 100): (0, 2, 0, 0, 0), ("deep", 100): (0, 0, 200_000, 0, 0), ("long", 60_003): (0, 0, 0, 0, 2),
            ("long", 60_005): (2, 0, 0, 0, 0), ("long", 120_004): (0, 0, 0, 2, 0)}
    loci = ["1:100-101", "1:60003-60004", "1:60005-60006", "1:120004-120006"]
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    before = spark.conf.get(setting)
    try:
        for forced in ("true", "false"):
            spark.conf.set(setting, forced)
            assert _counts(spark, reads, loci) == want
    finally:
        spark.conf.set(setting, before)


def test_allele_frequencies_and_copy_number_inputs(spark):
    lines = ["1\t11\t.\tA\tG,T\t.\t.\t.", "1\t11\t.\ta\tC\t.\t.\t.", "1\t12\t.\tC\tT\t.\t.\t."]
    reads = reads_df(spark, [
        read_row(T, "chr1", 9, "4M", "CAcG"), read_row(T, "chr1", 9, "4M", "CGTG"),
        read_row(T, "chr1", 9, "1M2D1M", "CG"), read_row(T, "chr1", 10, "1M", "N"),
        read_row(N, "chr1", 10, "1M", "t"), read_row(N, "chr1", 11, "1M")])
    got = {tuple(r) for r in alleles.allele_frequency(reads, vcf_df(spark, lines)).collect()}
    assert got == {
        (T, "1", 10, "A", "G,T", 1, 1, 0.5), (T, "1", 10, "a", "C", 1, 0, 0.0), (T, "1", 11, "C", "T", 1, 1, 0.5),
        (N, "1", 10, "A", "G,T", 0, 1, 1.0), (N, "1", 10, "a", "C", 0, 0, None)}
    inputs = {r.pos: r.tumor_log_r for r in alleles.copy_number_inputs(reads, vcf_df(spark, lines), T, N).collect()}
    assert inputs[10] == 2.0 and math.isclose(inputs[11], math.log2(3))
