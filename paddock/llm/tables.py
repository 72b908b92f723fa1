"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, *by: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder, in a folder for each value of ``by``, and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs a
    reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name) + "/table"
    df.write.partitionBy(*by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
