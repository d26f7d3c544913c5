"""Read a Parquet table (a file or a folder of files) as a stream, in file order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``, with the table's schema.

    New files dropped into a folder are picked up by later micro-batches; a
    single file is read as one batch.  Progress is tracked by the checkpoint of
    the query that consumes the stream.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(place).isDirectory() if store.exists(place) else not path.endswith(".parquet"):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    # A one-character class turns the file name into a glob that matches only itself.
    pattern = f"{name[:-1]}[{name[-1]}]"
    return reader.option("basePath", folder).parquet(os.path.join(folder, pattern))
