"""Loci lists: parse, bind to the contig dictionary, merge and expand per list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusdepth.operators.intervals import (
    expand_bases, resolve_checked, resolve_loci, union_intervals,
)
from locusdepth.sources.loci import read_loci, rejected_loci


def resolved_loci(loci_lists: DataFrame, contigs: DataFrame) -> DataFrame:
    """Valid items on known contigs, ends within the contig; bare names whole contigs."""
    return resolve_loci(read_loci(loci_lists), contigs)


def loci_rejections(loci_lists: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every rejected item with its reason: malformed, unknown contig or past end."""
    bound = (resolve_checked(read_loci(loci_lists), contigs)
             .where(F.col("reason").isNotNull())
             .select("list_name", "line_no", "item_no", F.col("name").alias("text"), "reason"))
    return rejected_loci(loci_lists).unionByName(bound)


def merge_loci(loci_lists: DataFrame, contigs: DataFrame) -> DataFrame:
    """Maximal merged intervals per list and dictionary contig."""
    return (union_intervals(resolved_loci(loci_lists, contigs), ["list_name"])
            .select("list_name", "contig", "start_pos", "end_pos"))


def expand_loci(loci_lists: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every distinct base of each list: list_name, contig, pos."""
    return expand_bases(resolved_loci(loci_lists, contigs), ["list_name"])
