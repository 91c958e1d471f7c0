"""Tables written between steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentiontally.session import new_run_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    The written table cuts the lineage: a later step that fails, or an
    executor that is lost, rereads files instead of repeating the work.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path, **options)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
