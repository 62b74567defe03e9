"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourcast.session import shared_dir


def in_small_batches(spark: SparkSession) -> None:
    """Has Spark pass rows to Python a few megabytes at a time from now on.

    Texts are long, and each Python worker holds several copies of its batch beside the executor's."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def stored(df: DataFrame, label: str, bucket_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    With ``bucket_by``, by which the rows must already be grouped, they are stored by the hash of
    that column, so that joins on it don't move them again.

    This cuts the lineage so that a lost executor costs no recomputation, and gives the
    planner the table's real size, by which it decides whether a join may broadcast it.
    """
    spark = df.sparkSession
    name = f"{label}-{uuid.uuid4().hex}"
    path = f"{shared_dir(spark)}/hourcast/corpus/{name}"
    if bucket_by:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = name.replace("-", "_")
        df.write.option("path", path).bucketBy(parts, bucket_by).saveAsTable(table)
        return spark.table(table)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
