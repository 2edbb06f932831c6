"""Reference genome FASTA text files as positioned chunks.

A FASTA file is a run of records: a ``>name`` header line, then lines of
bases. A header written as a region, ``>chr1:5001-8000`` (1-based, as region
extracts print it), places its bases from 0-based position 5000; any other
header starts its contig at 0 and its name is the header's first word.

Lines are read in parallel, one input split per task. Line order inside a
split comes from the scan (file, split start, row id); a window per split
attaches each line to the last header before it, and a second window over
the splits of a file (a table with one row per split) carries the contig and
offset into splits that begin in the middle of a record. Lines are then cut
at chunk edges and each chunk's pieces are concatenated in position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REGION = r"^([^:\s]+):([0-9]+)-([0-9]+)$"
CHUNK = 1000


def _lines(spark: SparkSession, paths) -> DataFrame:
    raw = spark.read.text(paths)
    value = F.regexp_replace("value", r"\s+$", "")
    header = value.startswith(">")
    name = F.regexp_extract(value, r"^>\s*(\S+)", 1)
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("idx"),
        header.alias("is_header"),
        F.when(header, name).alias("name"),
        F.when(header, F.lit(0)).otherwise(F.length(value)).cast("bigint").alias("n"),
        F.when(~header, value).alias("bases"))


def _located(lines: DataFrame) -> DataFrame:
    """Lines with the header they belong to and their offset after it."""
    in_split = Window.partitionBy("file", "split").orderBy("idx")
    upto = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (lines
              .withColumn("seg", F.sum(F.col("is_header").cast("int")).over(upto))
              .withColumn("local_name", F.last("name", ignorenulls=True).over(upto)))
    seg_w = Window.partitionBy("file", "split", "seg").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, -1)
    located = marked.withColumn("local_off", F.coalesce(F.sum("n").over(seg_w), F.lit(0)))

    per_split = located.groupBy("file", "split").agg(
        F.max("seg").alias("segs"),
        F.sum(F.when(F.col("seg") == 0, F.col("n")).otherwise(0)).alias("head_bases"),
        F.max_by("name", F.when(F.col("is_header"), F.col("idx"))).alias("last_name"),
        F.max(F.when(F.col("is_header"), F.col("idx"))).alias("last_header_idx"))
    tails = located.join(per_split.select("file", "split", "last_header_idx"), ["file", "split"]) \
        .where(F.col("idx") > F.col("last_header_idx")) \
        .groupBy("file", "split").agg(F.sum("n").alias("tail_bases"))
    splits = per_split.join(tails, ["file", "split"], "left").fillna(0, ["tail_bases"])

    # Carry (name, offset) across splits: one row per split of a file.
    w = Window.partitionBy("file").orderBy("split")
    has_header = F.col("segs") > 0
    carried = (splits
               .withColumn("grp", F.sum(has_header.cast("int")).over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("prev_grp", F.coalesce(F.lag("grp").over(w), F.lit(0))))
    anchor = Window.partitionBy("file", "prev_grp").orderBy("split")
    grp_info = carried.where(has_header).select(
        "file", F.col("grp").alias("prev_grp"), F.col("last_name").alias("in_name"),
        F.col("tail_bases").alias("anchor_bases"))
    entering = (carried.join(grp_info, ["file", "prev_grp"], "left")
                .withColumn("gap", F.coalesce(F.sum("head_bases").over(
                    anchor.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .select("file", "split", "in_name",
                        (F.coalesce("anchor_bases", F.lit(0)) + F.col("gap")).alias("in_off")))
    return (located.join(entering, ["file", "split"])
            .where(~F.col("is_header") & F.coalesce(F.col("local_name"), F.col("in_name"))
                   .isNotNull())
            .select(F.when(F.col("seg") == 0, F.col("in_name")).otherwise(F.col("local_name"))
                    .alias("header"),
                    F.when(F.col("seg") == 0, F.col("in_off") + F.col("local_off"))
                    .otherwise(F.col("local_off")).alias("off"),
                    "n", "bases"))


def fasta_chunks(spark: SparkSession, paths, chunk_size: int = CHUNK) -> DataFrame:
    """Chunks of the genome: contig, start_pos (a multiple of ``chunk_size``), bases."""
    located = _located(_lines(spark, paths)).where(F.col("n") > 0)
    region = F.col("header").rlike(REGION)
    placed = located.select(
        F.when(region, F.regexp_extract("header", REGION, 1)).otherwise(F.col("header"))
        .alias("contig"),
        (F.when(region, F.regexp_extract("header", REGION, 2).cast("bigint") - 1).otherwise(0)
         + F.col("off")).alias("start"), "n", "bases")
    first = F.floor(F.col("start") / chunk_size).cast("bigint")
    last = F.floor((F.col("start") + F.col("n") - 1) / chunk_size).cast("bigint")
    pieces = placed.select("contig", "start", "bases",
                           F.explode(F.sequence(first, last)).alias("chunk"))
    lo = F.greatest(F.col("start"), F.col("chunk") * chunk_size)
    hi = F.least(F.col("start") + F.length("bases"), (F.col("chunk") + 1) * chunk_size)
    cut = pieces.select("contig", "chunk", lo.alias("at"),
                        F.col("bases").substr(lo - F.col("start") + 1, hi - lo).alias("piece"))
    return (cut.groupBy("contig", "chunk")
            .agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("p"))
            .select("contig", (F.col("chunk") * chunk_size).alias("start_pos"),
                    F.array_join(F.col("p.piece"), "").alias("bases")))
