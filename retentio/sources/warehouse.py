"""Validated reads of the warehouse relations.

Each relation is read with its declared schema. Before reading, the file's own
schema is checked: a declared column that is missing, or stored with another
type, fails the read instead of silently turning into NULLs. Double columns
turn NaN into NULL on entry, so later comparisons and aggregates see one kind of
missing value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    """Path of a relation under a location: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Writers differ on whether a wall-clock timestamp carries a zone flag.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, timestamps) and isinstance(declared, timestamps)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None,
               fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one relation with its declared schema, checked against the file.

    With ``fmt`` ``jdbc``, ``location`` is the connection URL, and ``options`` hold
    what else the connection needs, such as user, driver or partitioning.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    path = table_path(location, name) if fmt == "parquet" else location
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        check_schema(name, spark.read.parquet(path).schema, schema)
        df = reader.schema(schema).load(path)
    elif fmt == "jdbc":
        df = reader.option("url", location).option("dbtable", name).load()
        check_schema(name, df.schema, schema)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    else:
        df = reader.schema(schema).option("header", "true").load(f"{location.rstrip('/')}/{name}")
    return nan_to_null(df)


@dataclass
class Sources:
    """The seven warehouse relations and the score log, read lazily on first use."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    options: Mapping[str, str] | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name, fmt=self.fmt, options=self.options)
        return self._cache[name]

    @property
    def student_terms(self) -> DataFrame:
        return self.table("student_terms")

    @property
    def degrees(self) -> DataFrame:
        return self.table("degrees")

    @property
    def registrations(self) -> DataFrame:
        return self.table("registrations")

    @property
    def class_sections(self) -> DataFrame:
        return self.table("class_sections")

    @property
    def tests(self) -> DataFrame:
        return self.table("tests")

    @property
    def financial_aid(self) -> DataFrame:
        return self.table("financial_aid")

    @property
    def service_indicators(self) -> DataFrame:
        return self.table("service_indicators")

    @property
    def score_history(self) -> DataFrame:
        return self.table("score_history")


def load_sources(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> Sources:
    """All source relations under ``location`` (read on first use)."""
    return Sources(spark, location, fmt, options)


def source_summary(sources: Sources, names: list[str] | None = None) -> DataFrame:
    """One row per relation: rows, distinct rows (NULL equal to NULL), declared columns.

    The distinct count groups on every column, so exact copies collapse in the
    map-side partial aggregate before any row is shuffled.
    """
    names = names or list(SOURCE_SCHEMAS)
    parts = []
    for name in names:
        df = sources.table(name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("columns")))
    return reduce(DataFrame.unionByName, parts)
