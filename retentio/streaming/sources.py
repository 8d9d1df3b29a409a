"""Reading a source relation as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retentio.sources.warehouse import nan_to_null, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, location: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a relation's files with its declared schema (NaN turned into NULL).

    A relation stored as a folder is streamed file by file; a single file is
    streamed through its parent folder with a name filter.
    """
    path = table_path(location, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        parent, _, base = path.rpartition("/")
        df = reader.option("basePath", parent).option("pathGlobFilter", base).parquet(parent)
    return nan_to_null(df)
