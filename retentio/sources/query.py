"""Running user SQL over the source relations with term parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.sources.schemas import SOURCE_SCHEMAS
from retentio.sources.warehouse import load_sources

# Term parameters of the spring feature query: the current spring and the three before it.
DEFAULT_PARAMS = {"term1": "2024SP", "term2": "2023SP", "term3": "2022SP", "term4": "2021SP"}

HEADCOUNT_BY_TERM = r"""
SELECT upper(regexp_replace(term, '\\s', '')) AS term, count(DISTINCT student_id) AS students
FROM student_terms
WHERE upper(regexp_replace(term, '\\s', '')) IN (upper(:term1), upper(:term2), upper(:term3), upper(:term4))
  AND lower(rtrim(enrolled)) = 'yes' AND lower(rtrim(instructional_area)) = 'semester credit'
GROUP BY 1
"""


def register_sources(spark: SparkSession, location: str) -> None:
    """Register every source relation (declared schema, NaN as NULL) as a temporary view."""
    sources = load_sources(spark, location)
    for name in SOURCE_SCHEMAS:
        sources.table(name).createOrReplaceTempView(name)


def run_query(spark: SparkSession, location: str, sql: str = HEADCOUNT_BY_TERM,
              params: dict[str, object] | None = None) -> DataFrame:
    """Run Spark SQL over the source views with named parameters (``:term1`` ...)."""
    register_sources(spark, location)
    args = dict(DEFAULT_PARAMS)
    args.update(params or {})
    used = {k: v for k, v in args.items() if f":{k}" in sql}
    return spark.sql(sql, args=used)
