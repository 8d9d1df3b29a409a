"""A table kept up to date from a stream, writing only the keys that a batch touches.

Every batch is merged to one row for each key and written into folders of its own,
by the column ``stored_by`` and then by batch; what earlier batches wrote stays as
it is. Reading merges the rows of a key once more. The merge has to give the same
whatever the order and however often a row comes: the latest event, the smallest
value, the set of different rows. So late and replayed events do no harm, and a
batch that is run again after a stop replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.session import path_exists


@dataclass(frozen=True)
class KeyedTable:
    """A maintained table under ``path`` with the columns of ``schema``, a DDL string or struct."""

    path: str
    schema: T.StructType | str
    merge: Callable[[DataFrame], DataFrame]
    stored_by: str

    def write(self, rows: DataFrame, batch: int) -> None:
        (self.merge(rows).withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.stored_by, "batch").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each key; no rows before the first batch."""
        empty = spark.createDataFrame([], self.schema)
        if not path_exists(spark, self.path):
            return empty
        stored = spark.read.schema(T.StructType([*empty.schema, T.StructField("batch", T.LongType())]))
        return self.merge(stored.parquet(self.path).select(empty.columns))

    def compact(self, spark: SparkSession, path: str) -> KeyedTable:
        """Write the merged table to a new folder, from which the stream can go on.

        Worth while once many small batches have gathered.
        """
        fresh = KeyedTable(path, self.schema, self.merge, self.stored_by)
        fresh.write(self.read(spark), -1)
        return fresh


def maintain(table: KeyedTable, stream: DataFrame, changes: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    """Bring ``table`` up to date with all that has arrived, then stop.

    ``changes`` turns a batch of the stream into rows of the table. A later call
    with the same ``checkpoint`` goes on where this one stopped.
    """
    query = (stream.writeStream.foreachBatch(lambda batch, number: table.write(changes(batch), number))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
