"""Bases read through a FASTA index equal the genome's, however files split across tasks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from locusdepth.sources.fasta_index import bases_in_files, fasta_index


def test_bases_of_two_files(spark, scratch):
    rng = random.Random(6)  # an invented genome
    genome, folder = {}, os.path.join(scratch, "genome")
    os.makedirs(folder)
    for name, records in (("a.fa", ((">chr1 first", "1", 0, 205, 20), (">chr2:101-160", "2", 100, 60, 15))),
                          ("b.fa", ((">chrM", "MT", 0, 7, 60), (">chr3", "3", 0, 90, 30), (">empty", "e", 0, 0, 9)))):
        with open(os.path.join(folder, name), "w") as out:
            for header, contig, start, size, width in records:
                bases = "".join(rng.choice("ACGTacgtN") for _ in range(size))
                genome |= {(contig, start + i): b for i, b in enumerate(bases)}
                out.write("\n".join([header, *(bases[i:i + width] for i in range(0, size, width))]) + "\n")
    sites = spark.range(-2, 300).select(F.explode(F.array(*map(F.lit, ("1", "2", "3", "MT", "e", "9")))).alias("contig"),
                                        F.col("id").alias("pos"))
    for split in ("128m", "16", "37"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            index = spark.createDataFrame(fasta_index(spark, folder).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert {(r.contig, r.pos): r.base for r in bases_in_files(sites, index).collect()} == genome, split


def test_lines_of_different_length_are_noticed(spark, scratch):
    path = os.path.join(scratch, "uneven.fa")
    with open(path, "w") as out:
        out.write(">1\nACGTACGT\nACG\nACGTACGT\n")
    sites = spark.range(18).select(F.lit("1").alias("contig"), F.col("id").alias("pos"))
    with pytest.raises(Exception, match="differ in length"):
        bases_in_files(sites, fasta_index(spark, path)).collect()
