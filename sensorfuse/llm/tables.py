"""Reading the corpus tables, and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.session import ship_package, work_dir

# Rows handed to Python at once: whole texts can be long, so a batch stays small.
ARROW_ROWS = 500


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def python_workers(spark: SparkSession) -> None:
    """Ready the session for Python functions: they find this package and get ``ARROW_ROWS`` rows at once."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))


def materialise(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back; ``zstd`` suits whole texts.

    Later steps then survive lost executors without repeating the work, and Spark
    knows the table's real size when it plans joins with it.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
