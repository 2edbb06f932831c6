"""Tumor/normal sequencing preprocessing for copy-number analysis, on Spark.

The package turns aligned reads, a variant catalogue kept as text lines and
loose loci lists into per-site read depth, tumor log2 depth ratios (LogR) and
B-allele frequencies (BAF), written in genome order.

Layout:

* ``functions``  column expressions (contig names, CIGAR arithmetic, text).
* ``sources``    readers that turn raw tables and files into typed DataFrames.
* ``operators``  reusable DataFrame -> DataFrame building blocks (interval
  sweeps, binned range joins, genome ordering).
* ``plans``      the analyses themselves, composed from operators.
* ``sinks``      text and columnar writers with the required layouts.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
