"""Materialising an intermediate result once, as a Parquet table in the shared folder.

``DataFrame.checkpoint`` on a plan that is not persisted computes the plan
twice (once to count, once to write).  Writing the rows as Parquet under the
folder named by ``spark.checkpoint.dir`` computes them once, stores them
columnar and compressed, cuts the lineage (a lost executor re-reads the files
instead of replaying the plan) and reads back in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from urbanflow.session import run_dir


def materialise(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return it read back."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
