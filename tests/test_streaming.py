"""Streaming jobs: restarting from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

from builders import READS_SCHEMA, loci_df, read_row, vcf_df
from locusdepth.streaming.incremental import (
    current_site_depth, stream_loci_from_vcf, stream_site_depth, streamed_loci,
)


def test_site_depth_stream_restarts_without_double_counting(spark, scratch):
    src, out = os.path.join(scratch, "reads"), os.path.join(scratch, "out")
    loci = loci_df(spark, ["chr1:0-20,"])
    first = [read_row("s", "chr1", 2, "5M"), read_row("s", "chr1", 4, "3M")]
    second = [read_row("s", "chr1", 3, "2M"), read_row("s", "chr1", 3, "2M")]
    spark.createDataFrame(first, READS_SCHEMA).coalesce(1).write.parquet(src)
    stream_site_depth(spark, src, loci, out)
    stream_site_depth(spark, src, loci, out)
    spark.createDataFrame(second, READS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    stream_site_depth(spark, src, loci, out)
    got = {r.pos: r.depth for r in current_site_depth(spark, out).collect()}
    assert got == {2: 1, 3: 3, 4: 4, 5: 2, 6: 2}


def test_loci_stream_appends_once(spark, scratch):
    src, out = os.path.join(scratch, "vcf"), os.path.join(scratch, "out")
    vcf_df(spark, ["1\t5\t.\tA\tG,T\t.\t.\tRS=1", "1\t9\t.\tA\tG\t.\t.\tINT"]).coalesce(1) \
        .write.parquet(src)
    stream_loci_from_vcf(spark, src, out)
    vcf_df(spark, ["2\t7\t.\tAC\tA\t.\t.\tRS=3"], "b.vcf").coalesce(1).write.mode("append") \
        .parquet(src)
    stream_loci_from_vcf(spark, src, out)
    stream_loci_from_vcf(spark, src, out)
    got = sorted((r.contig, r.start_pos, r.end_pos, r.alt) for r in streamed_loci(spark, out).collect())
    assert got == [("1", 4, 5, "G"), ("1", 4, 5, "T"), ("2", 6, 8, "A")]
    labels = sorted(r.value for r in spark.read.text(os.path.join(out, "loci_labels")).collect())
    assert labels == ["1:4-5,", "1:4-5,", "2:6-8,"]


def test_merged_depth_replaces_batches_and_counts_a_replayed_one_once(spark, scratch):
    src, out = os.path.join(scratch, "reads"), os.path.join(scratch, "out")
    loci = loci_df(spark, ["chr1:0-20,"])
    for start in range(5):
        reads = spark.createDataFrame([read_row("s", "chr1", start, "5M")], READS_SCHEMA)
        reads.coalesce(1).write.mode("append").parquet(src)
    run = lambda: stream_site_depth(spark, src, loci, out, files_per_batch=1, merge_every=2)
    run()
    want = {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: 4, 6: 3, 7: 2, 8: 1}
    assert {r.pos: r.depth for r in current_site_depth(spark, out).collect()} == want
    plan = current_site_depth(spark, out).inputFiles()
    assert {p.split("/")[-2] for p in plan if "depth_merged" in p} == {"through-3"}
    for batch in ("3", "4"):  # as if the run had died before it recorded these batches
        for name in (batch, f".{batch}.crc"):
            os.remove(os.path.join(out, "checkpoint", "commits", name))
        run()
        assert {r.pos: r.depth for r in current_site_depth(spark, out).collect()} == want


def test_old_batches_of_a_run_are_removed(spark, scratch):
    src, out = os.path.join(scratch, "reads"), os.path.join(scratch, "out")
    add = lambda start: (spark.createDataFrame([read_row("s", "chr1", start, "3M")], READS_SCHEMA)
                         .coalesce(1).write.mode("append").parquet(src))
    run = lambda: stream_site_depth(spark, src, loci_df(spark, ["chr1:0-20,"]), out, files_per_batch=1, merge_every=2)
    add(0)
    run()
    for start in range(1, 7):
        add(start)
    run()
    left = lambda name: sorted(f for f in os.listdir(os.path.join(out, name)) if not f.startswith((".", "_")))
    # Batch 0 stays, as an earlier run wrote it.
    assert left("depth_batches") == ["batch_id=0", "batch_id=4", "batch_id=5", "batch_id=6"]
    assert left("depth_merged") == ["through-3", "through-5"]
    assert {r.pos: r.depth for r in current_site_depth(spark, out).collect()} == {
        0: 1, 1: 2, 2: 3, 3: 3, 4: 3, 5: 3, 6: 3, 7: 2, 8: 1}


def test_depth_is_stored_as_runs_and_adds_up_with_single_bases(spark, scratch):
    src, out = os.path.join(scratch, "reads"), os.path.join(scratch, "out")
    reads = [read_row("s", "chr1", 4090, "1000M"), read_row("s", "chr1", 4090, "1000M")]
    spark.createDataFrame(reads, READS_SCHEMA).coalesce(1).write.parquet(src)
    stream_site_depth(spark, src, loci_df(spark, ["chr1:4000-6000,"]), out)
    # One run on each side of the edge between two genome bins, not a row for each base.
    assert spark.read.parquet(os.path.join(out, "depth_batches")).count() == 2
    old = spark.createDataFrame([("s", "1", 4095, 3), ("s", "1", 5999, 1)], "sample_id string, contig string, pos bigint, depth bigint")
    old.write.parquet(os.path.join(out, "depth_batches", "batch_id=1"))
    got = {r.pos: r.depth for r in current_site_depth(spark, out).collect()}
    assert got == {pos: 2 for pos in range(4090, 5090)} | {4095: 5, 5999: 1}
