"""Read raw files directly from a directory instead of a landing table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    substring_index,
    when,
    xxhash64,
)


def read_loose_files(
    spark: SparkSession,
    input_dir: str,
    source: str | None = None,
    files: Column | None = None,
) -> DataFrame:
    """Recursively read ``*.csv`` files and ``*.json`` user files into the ``landed_files`` schema.

    ``files`` is an optional filter predicate. A file's ID is a hash of its path and modification time,
    so a redelivered file is treated as new.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{csv,json}", recursiveFileLookup=True
    )
    raw_df = reader.load(input_dir)
    return (raw_df if files is None else raw_df.where(files)).select(
        xxhash64("path", "modificationTime").alias("file_id"),
        substring_index("path", "/", -1).alias("filename"),
        when(col("path").endswith(".csv"), "csv").otherwise("users").alias("kind"),
        lit(source).cast("string").alias("source"),
        col("modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
