"""Each operator applied to the tables of a folder, with production parameters.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame over all rows
and whole texts of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusdepth.llm import divergence, jaccard, languages, leaks, mixing, personal, quality, shards, tokens, vectors, warc
from locusdepth.session import fresh_dir
from locusdepth.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents: four-word shingles, Jaccard similarity of 0.85 or more."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), k=4, percent=85)


SHARDS = 40


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 40, its slot there, and its shard if there were 41.

    The id alone decides the shard. Size is the text's UTF-8 length plus 16 bytes.
    """
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shards.rendezvous_shard(["doc_id"], [1.0] * SHARDS).alias("shard"),
        shards.rendezvous_shard(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return (shards.number_slots(sized, ["doc_id"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop("copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface measures of every document, whether it fails the base rules, and whether it is kept."""
    judged = quality.judged(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{m}" for m in shown),
                         quality.base_failed(F.col("measures")).alias("base_failed"), "kept", "quality")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark passage, with the passage and how much of it is covered."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled four fifths of them.

    ``held_out`` marks the fifth, chosen by a checksum of the id, that nothing was learnt from.
    """
    docs = (read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))))
    model = languages.train(docs.where("not held_out"))
    return languages.identify(docs, model, keep=["doc_id", "held_out"])


MOST_TOKENS = 1024


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = tokens.count_tokens(docs, path, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after the pages are written to WARC files, copies as revisits, and read back."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    path = fresh_dir(spark, "pages-warc")
    warc.write_archive(warc.resolve_revisits(pages), path, "1970-01-01T00:00:00Z")
    return warc.read_archive(spark, path, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of addresses, card and phone numbers and credentials in every document."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in personal.KINDS),
                        F.sha2(personal.listed_spans(*personal.KINDS), 256).alias("base_sha256"),
                        personal.listed_spans(*personal.KINDS, "secret").alias("spans"))


def wording_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's wording is from the others of its language, and its 200 most typical terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding: same label, cosine similarity of 0.98 or more."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))
