"""Streaming versions of the depth and loci jobs.

Both jobs read their input table as a file stream and handle each
micro-batch with ``foreachBatch``: the batch is an ordinary DataFrame, so the
same sweep and parsing plans as the batch jobs apply to it. Each batch
writes its result under ``batch_id=<n>`` with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it, and the
checkpoint records which batches are done. Depth is additive over disjoint
sets of reads, so the current depth table is the sum over batch outputs. Every few
batches that sum is written as a table of its own, which replaces them for readers.
Depth is stored and summed as runs of equal depth; single sites first appear in the
table that readers get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusdepth.functions.text import locus_label
from locusdepth.operators.coverage import run_bases, sample_target_runs
from locusdepth.operators.intervals import SWEEP_BIN, bin_of, summed_pieces
from locusdepth.plans.sites import capture_pieces, loci_from_vcf
from locusdepth.session import shared_dir
from locusdepth.sources.alignments import aligned_intervals


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = _located(spark, path)
    fs.delete(p, True)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """A file stream over a table folder, or over one Parquet file of a folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _merged_through(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The last batch covered by a complete merged depth table (below ``before``, if given)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{base}/depth_merged")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    found = [int(s.getPath().getName().removeprefix("through-")) for s in fs.listStatus(folder)
             if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max((n for n in found if before is None or n < before), default=None)


# ``pos`` is a run's first base. Tables written before runs were stored have no end_pos
# and a row for each base.
RUNS_SCHEMA = "sample_id string, contig string, pos bigint, end_pos bigint, depth bigint"


def _summed_runs(spark: SparkSession, base: str, merged: int | None) -> DataFrame:
    """A merged table and the batches after it, summed: sample_id, contig, start_pos, end_pos, depth."""
    rows = spark.read.schema(f"{RUNS_SCHEMA}, batch_id bigint").parquet(f"{base}/depth_batches")
    if merged is not None:
        rows = (rows.where(F.col("batch_id") > merged).drop("batch_id")
                .unionByName(spark.read.schema(RUNS_SCHEMA).parquet(f"{base}/depth_merged/through-{merged}")))
    pieces = rows.select("sample_id", "contig", bin_of("pos", SWEEP_BIN).alias("bin"), F.col("pos").alias("start_pos"),
                         F.coalesce("end_pos", F.col("pos") + 1).alias("end_pos"), "depth")
    return summed_pieces(pieces, ["sample_id"]).drop("bin")


def stream_site_depth(spark: SparkSession, reads_path: str, loci_lists: DataFrame,
                      out_dir: str, files_per_batch: int = 64,
                      available_now: bool = True, merge_every: int = 16):
    """Keep per-sample capture-site depth current as alignment files arrive.

    Writes per-batch depth to ``<out_dir>/depth_batches``, after every
    ``merge_every`` batches the sum so far to ``<out_dir>/depth_merged``, and its
    checkpoint to ``<out_dir>/checkpoint``. The last two merged tables and the batches
    after the older one are kept for readers and replays; what came before is removed,
    if this run wrote it. Returns the streaming query (finished when
    ``available_now``).
    """
    base = out_dir.rstrip("/")
    # The static target table is computed once and kept in the shared checkpoint
    # folder, so batches read it instead of parsing the loci lists again.
    shared_dir(spark)
    targets = capture_pieces(loci_lists).checkpoint(eager=True)
    written: dict[str, int] = {}  # folders that this run made, by their last batch

    def write(runs: DataFrame, path: str, batch_id: int) -> None:
        if not _exists(spark, path):
            written[path] = batch_id
        runs.withColumnRenamed("start_pos", "pos").write.mode("overwrite").parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(sample_target_runs(aligned_intervals(batch), targets), f"{base}/depth_batches/batch_id={batch_id}", batch_id)
        if (batch_id + 1) % merge_every == 0:
            merged = _merged_through(spark, base, before=batch_id)
            write(_summed_runs(spark, base, merged), f"{base}/depth_merged/through-{batch_id}", batch_id)
            for path in [p for p, last in written.items() if merged is not None and last <= merged]:
                if not path.endswith(f"/through-{merged}"):
                    _remove(spark, path)
                    del written[path]

    return _run(_stream(spark, reads_path, files_per_batch), handle, f"{base}/checkpoint",
                available_now)


def current_site_depth(spark: SparkSession, out_dir: str) -> DataFrame:
    """The depth table as of the last finished batch: sample_id, contig, pos, depth.

    Reads the last merged table and the few batches after it, however many came before.
    """
    base = out_dir.rstrip("/")
    return (run_bases(_summed_runs(spark, base, _merged_through(spark, base)))
            .select("sample_id", "contig", "pos", F.col("depth").cast("bigint").alias("depth")))


def stream_loci_from_vcf(spark: SparkSession, vcf_path: str, out_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Turn catalogue lines into non-intronic loci as they arrive.

    Each batch appends its loci rows (``<out_dir>/loci_rows``) and their
    ``<contig>:<start>-<end>,`` labels (``<out_dir>/loci_labels``).
    """
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = loci_from_vcf(batch)
        rows.write.mode("overwrite").parquet(f"{base}/loci_rows/batch_id={batch_id}")
        (rows.select(locus_label("contig", "start_pos", "end_pos").alias("value"))
         .write.mode("overwrite").text(f"{base}/loci_labels/batch_id={batch_id}"))

    return _run(_stream(spark, vcf_path, files_per_batch), handle, f"{base}/checkpoint",
                available_now)


def streamed_loci(spark: SparkSession, out_dir: str) -> DataFrame:
    """All loci rows written so far: file_name, line_no, alt, contig, start_pos, end_pos."""
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/loci_rows")
            .select("file_name", "line_no", "alt", "contig", "start_pos", "end_pos"))
