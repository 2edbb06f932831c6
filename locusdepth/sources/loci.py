"""Loci lists: loosely formatted ``contig:start-end`` items, one text line per row.

Lines hold comma-separated items with stray spaces or tabs, trailing commas,
blank lines, repeats and typos; blanks may follow the colon. Coordinates are
0-based and half-open; a bare contig name stands for the whole contig.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.contigs import contig_key
from locusdepth.sources.text import numbered_lines

ITEM = r"^([^:]+):[ \t]*([0-9]+)-([0-9]+)$"
CAPTURE_PREFIX = "capture_"


def loci_items(loci_lists: DataFrame) -> DataFrame:
    """One row per non-empty item: list_name, line_no, item_no (from 1), text."""
    trimmed = F.transform(F.split(F.col("value"), ",", -1),
                          lambda x: F.regexp_replace(x, r"^[ \t]+|[ \t]+$", ""))
    items = F.filter(trimmed, lambda x: x != "")
    return (loci_lists
            .select("list_name", "line_no", F.posexplode(items).alias("idx", "text"))
            .select("list_name", "line_no", (F.col("idx") + 1).cast("int").alias("item_no"),
                    "text"))


def _parsed(items: DataFrame) -> DataFrame:
    bare = ~F.col("text").contains(":")
    start = F.regexp_extract("text", ITEM, 2).try_cast("bigint")
    end = F.regexp_extract("text", ITEM, 3).try_cast("bigint")
    ranged = F.col("text").rlike(ITEM) & start.isNotNull() & end.isNotNull() & (start <= end)
    return items.select(
        "list_name", "line_no", "item_no", "text",
        F.when(bare, F.col("text")).when(ranged, F.regexp_extract("text", ITEM, 1))
        .alias("contig"),
        F.when(bare, F.lit(0).cast("bigint")).when(ranged, start).alias("start_pos"),
        F.when(ranged, end).alias("end_pos"),
        (bare | ranged).alias("valid"),
    )


def read_loci(loci_lists: DataFrame) -> DataFrame:
    """Valid items, repeats kept; a bare name gives start 0 and a NULL end."""
    return (_parsed(loci_items(loci_lists)).where("valid")
            .select("list_name", "line_no", "item_no", "contig", "start_pos", "end_pos"))


def rejected_loci(loci_lists: DataFrame) -> DataFrame:
    """Malformed items (reversed bounds, letters in numbers...) for quarantine."""
    return (_parsed(loci_items(loci_lists)).where(~F.col("valid"))
            .select("list_name", "line_no", "item_no", "text",
                    F.lit("malformed").alias("reason")))


def capture_intervals(loci_lists: DataFrame) -> DataFrame:
    """Capture-target intervals keyed by contig key: contig, start_pos, end_pos.

    Lists named ``capture_*`` describe the targets; bare names (whole contigs)
    need a dictionary and are left to :func:`locusdepth.operators.intervals.resolve_loci`.
    """
    capture = loci_lists.where(F.col("list_name").startswith(CAPTURE_PREFIX))
    return (read_loci(capture).where(F.col("end_pos").isNotNull())
            .select(contig_key("contig").alias("contig"), "start_pos", "end_pos"))


def loci_from_text(spark, text: str, list_name: str = "inline") -> DataFrame:
    """Intervals from an inline loci string such as ``"1:100-200, 1:300-310"``."""
    lines = spark.createDataFrame([(list_name, 1, text)],
                                  "list_name string, line_no bigint, value string")
    return read_loci(lines)


def read_loci_files(spark, paths) -> DataFrame:
    """Loci text files as list rows: list_name (the file name), line_no, value.

    Line numbers come from :func:`locusdepth.sources.text.numbered_lines`.
    """
    return numbered_lines(spark, paths).select(
        F.col("file_name").alias("list_name"), "line_no", "value")
