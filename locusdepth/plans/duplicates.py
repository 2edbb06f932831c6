"""PCR duplicates found by where their fragments begin and end.

Copies of one molecule start and end at the same reference positions, whatever
their names. A fragment (the alignments of one read name) is therefore described
by the set of its reads' outer positions; fragments of one library with equal sets
are copies, and the one with the best base qualities stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusdepth.functions.cigar import reference_span
from locusdepth.sources.alignments import DUPLICATE, SECONDARY, SUPPLEMENTARY, has_flag, is_aligned

REVERSE = 16
FRAGMENT = ["sample_id", "read_group", "read_name"]


def _clipped(pattern: str) -> Column:
    """Summed S and H lengths of the CIGAR's part that ``pattern`` matches."""
    clips = F.regexp_extract_all(F.regexp_extract("cigar", pattern, 0), F.lit("([0-9]+)"), 1)
    return F.aggregate(clips, F.lit(0).cast("bigint"), lambda acc, n: acc + n.cast("bigint"))


def outer_position() -> Column:
    """Where the read would begin on its strand if its clipped bases were aligned too."""
    forward = F.col("start_pos") - _clipped("^([0-9]+[SH])+")
    reverse = F.col("start_pos") + reference_span("cigar") + _clipped("([0-9]+[SH])+$")
    return F.when(has_flag(REVERSE), reverse).otherwise(forward)


def total_quality() -> Column:
    """Sum of the read's base qualities (character code minus 33); 0 without qualities."""
    codes = F.aggregate(F.split("qual", ""), F.lit(0).cast("bigint"), lambda acc, c: acc + F.ascii(c))
    return F.coalesce(codes - 33 * F.length("qual"), F.lit(0).cast("bigint"))


def _fragments(reads: DataFrame) -> DataFrame:
    """sample_id, read_group, read_name, quality and a fingerprint of the set of end points.

    Repeated rows count once. They are recognised by a hash of all columns, so
    bases and qualities are not shuffled; the hash also covers which columns are
    null. The fingerprint combines two hashes of each distinct end point with
    exclusive or, so a fragment takes the same memory however many rows it has.
    """
    columns = [F.col(c) for c in reads.columns]
    row = F.xxhash64(*columns, *(c.isNull() for c in columns))
    counting = reads.where(is_aligned() & ~has_flag(SECONDARY) & ~has_flag(SUPPLEMENTARY))
    end = ["contig", "reverse", "outer"]
    rows = counting.select(*FRAGMENT, "contig", has_flag(REVERSE).alias("reverse"),
                           outer_position().alias("outer"), total_quality().alias("quality"),
                           row.alias("row")).distinct()
    ends = rows.groupBy(*FRAGMENT, *end).agg(F.sum("quality").alias("quality"))
    return ends.groupBy(*FRAGMENT).agg(
        F.sum("quality").alias("quality"), F.count(F.lit(1)).alias("ends"),
        F.bit_xor(F.xxhash64(*end)).alias("first_hash"),
        F.bit_xor(F.xxhash64(F.lit("second"), *end)).alias("second_hash"))


def mark_duplicates(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """sample_id, read_group, read_name, duplicate: one row per fragment.

    Of each group of copies the fragment with the highest summed quality stays,
    the smallest (read_group, read_name) on ties. The best fragment is found by an
    aggregate that combines before the shuffle, so thousands of copies of one
    molecule never meet in one window. Fragments of read groups without a known
    library are compared with each other. The duplicate flag of the input is ignored.
    """
    libraries = read_groups.select("read_group", "library")
    fragments = (_fragments(reads).join(libraries, "read_group", "left")
                 .withColumn("known", F.col("library").isNotNull())
                 .withColumn("library", F.coalesce("library", F.lit(""))))
    copies = ["sample_id", "known", "library", "ends", "first_hash", "second_hash"]
    rank = F.struct((-F.col("quality")).alias("quality"), "read_group", "read_name")
    best = fragments.groupBy(*copies).agg(F.min(rank).alias("best"))
    return fragments.join(best, copies).select(
        *FRAGMENT, ((F.col("read_group") != F.col("best.read_group"))
                    | (F.col("read_name") != F.col("best.read_name"))).alias("duplicate"))


def with_duplicate_flags(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """All alignment rows, the duplicate bit set for duplicates and cleared for other fragments.

    Rows of reads without any placed primary alignment keep their flag.
    """
    marked = reads.join(mark_duplicates(reads, read_groups), FRAGMENT, "left")
    flag = (F.when(F.col("duplicate"), F.col("flag").bitwiseOR(DUPLICATE))
            .when(~F.col("duplicate"), F.col("flag").bitwiseAND(~DUPLICATE)).otherwise(F.col("flag")))
    return marked.withColumn("flag", flag.cast("int")).select(*reads.columns)
