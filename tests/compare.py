"""Helpers comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("contigs", "specimens", "read_groups", "aligned_reads", "ref_chunks", "vcf_lines",
          "loci_lists")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return Counter(tuple(_norm(v) for v in r)
                   for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
