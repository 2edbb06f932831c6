"""FASTA text read back as positioned chunks, also when files split across tasks."""

from __future__ import annotations

import os

from locusdepth.sources.fasta import fasta_chunks


def test_records_lines_and_splits(spark, scratch):
    # Made-up genome text: a region record, a whole-contig record, odd line widths.
    text = [">chr1:11-40 extract", "ACGTACGTAC", "GTACGTACGTACGTA", "CGTAC", ">chr2 plain",
            "aaaaccccggggtttt", "NNNN"]
    path = os.path.join(scratch, "g.fa")
    with open(path, "w") as fh:
        fh.write("\n".join(text) + "\n")
    for split_bytes in (None, "16", "40"):
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            got = {(r.contig, r.start_pos): r.bases for r in fasta_chunks(spark, path, 10).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert got == {("chr1", 10): "ACGTACGTAC", ("chr1", 20): "GTACGTACGT",
                       ("chr1", 30): "ACGTACGTAC", ("chr2", 0): "aaaaccccgg",
                       ("chr2", 10): "ggttttNNNN"}, split_bytes
