"""Tumors without a normal of their own beside the pooled normals, at the edge of a genome bin."""

from __future__ import annotations

from math import inf

from builders import loci_df, read_row, reads_df
from locusdepth.plans.normals import unmatched_log_ratios


def test_the_pool_meets_every_tumor_without_being_copied_for_each(spark, capsys):
    people = spark.createDataFrame([("t1", 1, "tumor"), ("t2", 2, "tumor"), ("n1", 3, "normal"), ("n2", 4, "normal")],
                                   "sample_id string, patient_id bigint, kind string")
    reads = reads_df(spark, [read_row("n1", "1", 4090, "10M"), read_row("n2", "2", 0, "5M"), read_row("t1", "1", 4095, "2M"),
                             read_row("t2", "2", 0, "5M")])
    rows = unmatched_log_ratios(reads, loci_df(spark, ["1:4094-4098"]), people)
    rows.explain()
    assert "CartesianProduct" not in capsys.readouterr().out
    got = {(r.tumor_sample_id, r.pos): (r.log_r, r.tumor_depth, r.normal_depth) for r in rows.collect()}
    none, one = (-inf, 0, 0.5), (1.0, 1, 0.5)
    assert got == {("t1", 4094): none, ("t1", 4095): one, ("t1", 4096): one, ("t1", 4097): none,
                   **{("t2", pos): none for pos in range(4094, 4098)}}
