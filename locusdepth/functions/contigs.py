"""Contig-name expressions: prefix stripping, the shared key, genome rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chr(c) -> Column:
    """Remove one leading lower-case ``chr`` (``chrchr1`` -> ``chr1``)."""
    return F.regexp_replace(_col(c), r"^chr", "")


def contig_key(c) -> Column:
    """Name used to match contigs across sources: no ``chr``, ``M`` as ``MT``.

    Reads say ``chr1``/``chrM``, catalogues ``1``/``MT``; both map to the same
    key. Case is kept, so ``x`` and ``X`` stay different names.
    """
    stripped = strip_chr(c)
    return F.when(stripped == "M", F.lit("MT")).otherwise(stripped)


def chrom_rank(key) -> Column:
    """Genome-order rank of a contig key: 1-22, X/x 23, Y/y 24, MT 25, else NULL."""
    k = _col(key)
    return (
        F.when(k.rlike(r"^([1-9]|1[0-9]|2[0-2])$"), k.try_cast("int"))
        .when(k.isin("X", "x"), F.lit(23))
        .when(k.isin("Y", "y"), F.lit(24))
        .when(k == "MT", F.lit(25))
        .otherwise(F.lit(None).cast("int"))
    )


def genome_order(contig="contig", pos="pos") -> list[Column]:
    """Sort keys for genome order: ranked contigs first, then others by name."""
    c = _col(contig)
    return [chrom_rank(c).asc_nulls_last(), c.asc(), _col(pos).asc()]
