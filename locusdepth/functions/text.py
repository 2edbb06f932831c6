"""Text renderings of positions, loci and result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from locusdepth.functions.contigs import strip_chr


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """A number printed as a double: ``3.0``, ``1.0E-4``, ``-Infinity``; NULL as ``NA``.

    Spark's double-to-string cast prints the shortest decimal that reads back
    to the same value, with an exponent below 1e-3 and from 1e7.
    """
    return F.coalesce(_col(c).cast("double").cast("string"), F.lit("NA"))


def position_label(contig, pos, one_based: bool = False) -> Column:
    """``chr<name>:<pos>``; ``1`` and ``chr1`` both print as ``chr1``.

    Positions are 0-based as computed; ``one_based`` prints ``pos + 1`` for
    tools that expect 1-based loci (the values themselves are not shifted).
    """
    p = _col(pos) + 1 if one_based else _col(pos)
    return F.concat(F.lit("chr"), strip_chr(contig), F.lit(":"), p.cast("string"))


def locus_label(contig, start, end) -> Column:
    """``<contig>:<start>-<end>,`` with the contig name unchanged."""
    return F.concat(_col(contig), F.lit(":"), _col(start).cast("string"), F.lit("-"),
                    _col(end).cast("string"), F.lit(","))


def tsv_line(label, *measures) -> Column:
    """Label and measures joined by tabs, measures printed by :func:`double_text`."""
    return F.concat_ws("\t", _col(label), *[double_text(m) for m in measures])
