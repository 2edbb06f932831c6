"""Variant catalogue kept as raw text lines (file_name, line_no, value).

Each file has ``##`` meta lines, one ``#CHROM`` header, then tab-separated
records ``CHROM POS ID REF ALT QUAL FILTER INFO`` with a 1-based POS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 8
INTRON = "INT"


def _stripped(col="value"):
    return F.regexp_replace(F.col(col), r"\r$", "")


def _record_lines(lines: DataFrame) -> DataFrame:
    text = _stripped()
    return (lines.where(~text.startswith("#") & (text != ""))
            .select("file_name", "line_no", F.split(text, "\t", -1).alias("f")))


def catalogue_records(lines: DataFrame) -> DataFrame:
    """Records with at least eight fields, one row per line (not per allele)."""
    f = F.col("f")
    return (_record_lines(lines).where(F.size(f) >= MIN_FIELDS)
            .select("file_name", "line_no",
                    F.get(f, 0).alias("contig"),
                    (F.get(f, 1).try_cast("bigint") - 1).alias("start_pos"),
                    F.when(F.get(f, 2) != ".", F.get(f, 2)).alias("id"),
                    F.get(f, 3).alias("ref"),
                    F.get(f, 4).alias("alt_text"),
                    F.regexp_replace(F.get(f, 7), "\r", "").alias("info")))


def rejected_records(lines: DataFrame) -> DataFrame:
    """Record lines with fewer than eight fields, kept for quarantine."""
    text = _stripped()
    short = F.size(F.split(text, "\t", -1)) < MIN_FIELDS
    return (lines.where(~text.startswith("#") & (text != "") & short)
            .select("file_name", "line_no", "value",
                    F.lit("fewer than 8 fields").alias("reason")))


def read_variants(lines: DataFrame) -> DataFrame:
    """One row per record and ALT allele, with the reference end of the record."""
    rec = catalogue_records(lines)
    return (rec.select("*", F.explode(F.split("alt_text", ",", -1)).alias("alt"))
            .select("file_name", "line_no", "contig", "start_pos",
                    (F.col("start_pos") + F.length("ref")).cast("bigint").alias("end_pos"),
                    "id", "ref", "alt", "info"))


def drop_intronic(lines: DataFrame) -> DataFrame:
    """Drop every line containing the case-sensitive substring ``INT``.

    This is the catalogue filter the loci are built from. It also drops the
    ``##INFO=<ID=INT...>`` header and records of genes such as ``HINT3``.
    """
    return lines.where(~F.col("value").contains(INTRON))


def drop_intronic_flag(lines: DataFrame) -> DataFrame:
    """Drop only records whose INFO carries the exact ``INT`` flag; headers stay."""
    text = _stripped()
    f = F.split(text, "\t", -1)
    is_record = ~text.startswith("#") & (text != "") & (F.size(f) >= MIN_FIELDS)
    flagged = F.array_contains(F.split(F.regexp_replace(F.get(f, 7), "\r", ""), ";", -1), INTRON)
    return lines.where(~(is_record & F.coalesce(flagged, F.lit(False))))
