"""Bases at sites read straight from FASTA files, through an index of their lines.

A genome file has gigabytes, a list of sites needs a few bytes of it. The index
tells where each record's bases begin and how long its lines are, so the byte that
holds a base can be computed, and tasks read only the stretches around their sites.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.operators.intervals import bin_of, bins_spanned
from locusdepth.sources.bgzf import open_file
from locusdepth.sources.fasta import REGION

RECORD_BIN = 1 << 20
STRETCH = 1 << 22  # bytes of a file that one group of sites shares
GAP = 1 << 16  # sites closer than this are read together


def fasta_index(spark: SparkSession, paths) -> DataFrame:
    """Where the bases of each record are: file, contig, start_pos, end_pos, first_byte, line_bases.

    Lines end in a single line feed, and all lines of a record but its last have the
    same length, as other tools ask of indexed genome files too. The files are read
    once, in parallel; store the result to use it again.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("idx"), F.octet_length("value").cast("long").alias("n"),
        F.when(F.col("value").startswith(">"), F.regexp_extract("value", r"^>\s*(\S+)", 1)).alias("name"))
    sizes = lines.groupBy("file", "split").agg(F.sum(F.col("n") + 1).alias("size"))
    by_split = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "split", F.coalesce(F.sum("size").over(by_split), F.lit(0)).alias("before"),
                           F.sum("size").over(Window.partitionBy("file")).alias("file_size"))
    in_split = Window.partitionBy("file", "split").orderBy("idx")
    # Headers and the lines after them; the first line of a split may follow a header of the split before.
    marks = (lines.withColumn("at", F.sum(F.col("n") + 1).over(in_split) - F.col("n") - 1)
             .withColumn("follows", F.row_number().over(in_split) == 1)
             .withColumn("follows", F.col("follows") | F.lag("name").over(in_split).isNotNull())
             .where(F.col("name").isNotNull() | F.col("follows")).join(offsets, ["file", "split"])
             .select("file", "name", "n", (F.col("at") + F.col("before")).alias("at"), "file_size"))
    in_file = Window.partitionBy("file").orderBy("at")
    next_header = F.min(F.when(F.col("name").isNotNull(), F.col("at"))).over(
        in_file.rowsBetween(1, Window.unboundedFollowing))
    records = (marks.withColumn("line_bases", F.lead(F.when(F.col("name").isNull(), F.col("n"))).over(in_file))
               .withColumn("end_byte", F.coalesce(next_header, "file_size")).where("name is not null")
               .withColumn("first_byte", F.col("at") + F.col("n") + 1)
               .withColumn("bytes", F.col("end_byte") - F.col("first_byte"))
               .where("line_bases > 0"))
    region = F.col("name").rlike(REGION)
    start = F.when(region, F.regexp_extract("name", REGION, 2).cast("long") - 1).otherwise(0)
    bases = F.col("bytes") - F.ceil(F.col("bytes") / (F.col("line_bases") + 1))
    return records.select("file", F.when(region, F.regexp_extract("name", REGION, 1)).otherwise(F.col("name"))
                          .alias("contig"), start.alias("start_pos"), (start + bases).alias("end_pos"),
                          "first_byte", "line_bases")


def _read_bases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = source = None
    for batch in batches:
        files, at = batch.column("file").to_pylist(), batch.column("at").to_numpy()
        cuts = [0, *(i for i in range(1, len(at)) if files[i] != files[i - 1] or not 0 <= at[i] - at[i - 1] < GAP), len(at)]
        found = np.empty(len(at), np.uint8)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if files[a] != path:
                path, source = files[a], open_file(files[a])
            source.seek(int(at[a]))
            text = np.frombuffer(source.read(int(at[b - 1] - at[a]) + 1), np.uint8)
            found[a:b] = text[at[a:b] - at[a]]
        if np.any(found <= 32):
            raise ValueError("a base lies on a line end: the lines of a record differ in length, or the index is old")
        yield pa.RecordBatch.from_arrays([batch.column("contig"), batch.column("pos"), pa.array(map(chr, found), pa.string())],
                                         names=["contig", "pos", "base"])


def bases_in_files(sites: DataFrame, index: DataFrame) -> DataFrame:
    """contig (key), pos, base of the distinct sites that a record of the index covers.

    Sites are dealt by stretches of the files and read in file order. Of several
    records with a site, the larger letter counts.
    """
    records = index.withColumn("contig", contig_key("contig")).withColumn(
        "bin", F.explode(bins_spanned(bin_size=RECORD_BIN)))
    off = F.col("pos") - F.col("start_pos")
    at = F.col("first_byte") + off + F.floor(off / F.col("line_bases"))
    placed = (sites.select("contig", "pos").distinct().withColumn("bin", bin_of("pos", RECORD_BIN))
              .join(records, ["contig", "bin"]).where("pos >= start_pos and pos < end_pos")
              .select("file", at.alias("at"), "contig", "pos"))
    read = (placed.repartition("file", F.floor(F.col("at") / STRETCH)).sortWithinPartitions("file", "at")
            .mapInArrow(_read_bases, "contig string, pos long, base string"))
    return read.groupBy("contig", "pos").agg(F.max("base").alias("base"))
