"""Intermediate tables in the cluster's shared folder.

They cut lineage, so a lost executor costs a reread instead of a recomputation,
and they let several later steps read one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from locusdepth.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder of the shared checkpoint folder, and reread."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
