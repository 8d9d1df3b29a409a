"""The feature table and the rows rejected for conflicts, written by one job."""

from __future__ import annotations

from retentio.plans import features
from retentio.session import work_dir
from retentio.sources.schemas import FEATURES


def test_conflicting_rows_are_written_beside_the_features(spark, data_dir):
    target = work_dir(spark, "feature-table-test")
    table = features.feature_table(spark, f"{data_dir}/odd", target=target)
    rejected = spark.read.parquet(f"{target}/rejected_student_terms").toPandas()
    assert table.schema == FEATURES
    keys = {(r.student_id, r.start_term) for r in table.select("student_id", "start_term").collect()}
    assert len(keys) == table.count() > 0
    versions = rejected.groupby(["student_id", "term_order"]).agg({"copies": "sum", "age_at_census": "size"})
    assert len(versions) > 0
    assert (versions.age_at_census >= 2).all()
    assert not rejected.drop(columns="copies").duplicated().any()
    assert not keys & set(zip(rejected.student_id, rejected.term))
