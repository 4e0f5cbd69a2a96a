"""Readers for the input tables in a data directory. Each is ``<name>.parquet``, a file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from celscope.schema import TABLE_SCHEMAS

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files added to its directory."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a plain path to be a directory. A glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
