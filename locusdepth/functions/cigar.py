"""CIGAR arithmetic as built-in Spark expressions (no Python per row).

A CIGAR string such as ``5S10M2D3I4N6=1X`` is a run of ``<length><op>``
pairs. Operations M, =, X consume both read and reference, I and S only the
read, D and N only the reference, H and P neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation groups of the SAM specification.
REF_OPS = ["M", "D", "N", "=", "X"]
READ_OPS = ["M", "I", "S", "=", "X"]
MATCH_OPS = ["M", "=", "X"]

# A well-formed CIGAR: one or more positive lengths, each followed by an op.
VALID_CIGAR = r"^(0*[1-9][0-9]*[MIDNSHP=X])+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cigar_lengths(cigar) -> Column:
    """Array of operation lengths (bigint)."""
    raw = F.regexp_extract_all(_col(cigar), F.lit(r"([0-9]+)[MIDNSHP=X]"), 1)
    return F.transform(raw, lambda x: x.try_cast("bigint"))


def cigar_ops(cigar) -> Column:
    """Array of operation letters."""
    return F.regexp_extract_all(_col(cigar), F.lit(r"[0-9]+([MIDNSHP=X])"), 1)


def _summed(cigar, ops: list[str]) -> Column:
    letters = "".join(ops)
    lengths = F.regexp_extract_all(_col(cigar), F.lit(f"([0-9]+)[{letters}]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x.try_cast("bigint"))


def reference_span(cigar) -> Column:
    """Reference bases an alignment covers: summed M, D, N, =, X lengths."""
    return _summed(cigar, REF_OPS)


def read_span(cigar) -> Column:
    """Bases the CIGAR expects in SEQ: summed M, I, S, =, X lengths."""
    return _summed(cigar, READ_OPS)


def is_valid_cigar(cigar) -> Column:
    return _col(cigar).rlike(VALID_CIGAR)


def aligned_blocks(cigar, ops: list[str]) -> Column:
    """Reference-consuming blocks of one alignment, as an array of structs.

    Each struct holds ``op``, ``length``, ``ref_offset`` (bases of reference
    consumed before the block) and ``read_offset`` (bases of SEQ consumed
    before it). Only blocks whose op is in ``ops`` are kept. One pass over
    the operations carries both offsets along.
    """
    steps = F.arrays_zip(cigar_ops(cigar).alias("op"), cigar_lengths(cigar).alias("length"))
    block_type = "array<struct<op:string,length:bigint,ref_offset:bigint,read_offset:bigint>>"
    start = F.struct(F.lit(0).cast("bigint").alias("ref"), F.lit(0).cast("bigint").alias("read"),
                     F.array().cast(block_type).alias("blocks"))

    def step(acc, x):
        block = F.struct(x["op"].alias("op"), x["length"].alias("length"),
                         acc["ref"].alias("ref_offset"), acc["read"].alias("read_offset"))
        keep = x["op"].isin(*ops) & (x["length"] > 0)
        return F.struct(
            (acc["ref"] + F.when(x["op"].isin(*REF_OPS), x["length"]).otherwise(0)).alias("ref"),
            (acc["read"] + F.when(x["op"].isin(*READ_OPS), x["length"]).otherwise(0)).alias("read"),
            F.when(keep, F.array_append(acc["blocks"], block)).otherwise(acc["blocks"])
            .alias("blocks"))

    return F.aggregate(steps, start, step, lambda acc: acc["blocks"])
