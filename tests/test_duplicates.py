"""Duplicate marking and pooled normals on small cases worked out by hand."""

from __future__ import annotations

import math

from builders import READS_SCHEMA, loci_df
from locusdepth.plans.duplicates import mark_duplicates, with_duplicate_flags
from locusdepth.plans.normals import unmatched_log_ratios


def _read(name, start, cigar, flag=0, qual=None, group="g1", sample="s"):
    return (sample, group, name, flag, "chr1", start, 60, cigar, None, None, 0, None, qual)


def test_copies_share_their_outer_positions(spark):
    rows = [
        _read("best", 100, "4M", qual="IIII"), _read("clipped", 102, "2S2M", qual="####"),
        _read("clipped", 102, "2S2M", qual="####"),  # a repeated row counts once
        _read("other library", 100, "4M", group="g2"), _read("reverse", 96, "4M", flag=16),
        _read("a tie", 200, "4M", qual="FF"), _read("b tie", 198, "2H1S1M", flag=1024, qual="FF"),
        _read("b tie", 201, "2H4M", flag=1024, qual=""), _read("unplaced", None, "4M", flag=4 + 1024)]
    reads = spark.createDataFrame(rows, READS_SCHEMA)
    groups = spark.createDataFrame([("g1", "l1"), ("g2", "l2")], "read_group string, library string")
    got = {r.read_name: r.duplicate for r in mark_duplicates(reads, groups).collect()}
    assert got == {"best": False, "clipped": True, "other library": False, "reverse": False,
                   "a tie": False, "b tie": False}
    flags = {(r.read_name, r.flag) for r in with_duplicate_flags(reads, groups).collect()}
    assert {("clipped", 1024), ("b tie", 0), ("unplaced", 1028), ("reverse", 16)} <= flags


def test_tumor_without_normal_meets_the_mean_of_all_normals(spark):
    people = spark.createDataFrame([("t", 1, "tumor"), ("n2", 2, " Normal"), ("n3", 3, "normal"),
                                    ("t2", 2, "tumor"), ("n4", 4, "normal")],
                                   "sample_id string, patient_id bigint, kind string")
    rows = [_read("a", 10, "2M", sample="t"), _read("b", 11, "2M", sample="n2"), _read("c", 11, "1M", sample="n3"),
            _read("d", 11, "1M", sample="n3"), _read("e", 11, "1M", sample="t2")]
    got = unmatched_log_ratios(spark.createDataFrame(rows, READS_SCHEMA), loci_df(spark, ["1:0-20"]), people)
    rows = {r.pos: (r.tumor_sample_id, r.log_r, r.tumor_depth, r.normal_depth) for r in got.collect()}
    assert rows == {10: ("t", None, 1, 0.0), 11: ("t", math.log2(1 / 1.5), 1, 1.5), 12: ("t", -math.inf, 0, 0.5)}
