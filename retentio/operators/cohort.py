"""Student-term rows: canonical form, conflicting rows, and the model's cohort."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal, norm, upper_code

KEY = ["student_id", "term_order"]

# Text columns compared in lower case without trailing spaces.
LOWER_TEXT = [
    "enrolled", "instructional_area", "early_college", "retention_status", "gender",
    "ethnicity", "star_eligibility", "declared_degree", "full_or_part_time",
    "athletic_indicator", "academic_plan",
]
# Term codes: upper case, no white space.
CODE_TEXT = ["term", "starting_cohort_term"]
# College codes: upper case, no trailing spaces.
UPPER_TEXT = ["home_college"]

# Academic plans the spring model leaves out.
EXCLUDED_PLANS = ["Communications Technology-AAS", "Electric Construction Tech-AAS"]


def canonical_student_terms(st: DataFrame) -> DataFrame:
    """Student-term rows with every text column in its canonical comparison form.

    Two rows that the warehouse considers equal (case and trailing spaces aside)
    become identical, so exact-duplicate removal and conflict detection are
    plain equality on all columns.
    """
    cols = []
    for c in st.columns:
        if c in LOWER_TEXT:
            cols.append(norm(c).alias(c))
        elif c in CODE_TEXT:
            cols.append(code(c).alias(c))
        elif c in UPPER_TEXT:
            cols.append(upper_code(c).alias(c))
        else:
            cols.append(F.col(c))
    return st.select(*cols)


def student_term_versions(st_c: DataFrame) -> DataFrame:
    """Distinct canonical rows with their number of copies (``_copies``).

    Grouping on every column collapses exact copies in the map-side partial
    aggregate, so a heavily duplicated student never reaches one task whole.
    """
    return st_c.groupBy(*st_c.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _with_version_counts(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY)
    return (versions
            .withColumn("_n_versions", F.count(F.lit(1)).over(w))
            .withColumn("_n_rows", F.sum("_copies").over(w)))


def rejected_student_terms(st: DataFrame) -> DataFrame:
    """The rows that ``clean_student_terms`` leaves out, for whoever corrects the source.

    One row per version of a conflicting student-term, in canonical form, with
    ``copies``, how often the source holds it.
    """
    versions = _with_version_counts(student_term_versions(canonical_student_terms(st)))
    return (versions.filter(F.col("_n_versions") >= 2).withColumnRenamed("_copies", "copies")
            .drop("_n_versions", "_n_rows"))


def source_key_violations(rejected: DataFrame) -> DataFrame:
    """Student-terms delivered as two or more different rows, from their rejected rows.

    ``n_rows`` counts all rows of the student-term, copies included;
    ``n_versions`` the different rows after canonicalising text.
    """
    return (rejected.groupBy(*KEY)
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_versions")))


def clean_student_terms(st: DataFrame) -> DataFrame:
    """One canonical row per student-term; conflicting student-terms are left out."""
    versions = _with_version_counts(student_term_versions(canonical_student_terms(st)))
    return (versions.filter(F.col("_n_versions") == 1)
            .drop("_copies", "_n_versions", "_n_rows"))


def wanted_terms(terms: Iterable[str]) -> list[str]:
    """Canonical codes of a term list; blank entries are padding and are ignored."""
    return [code_literal(t) for t in terms if t and t.strip()]


def filter_terms(df: DataFrame, terms: Iterable[str], col: str = "term") -> DataFrame:
    """Keep rows whose term code is in the list, ignoring case and spaces."""
    return df.filter(code(col).isin(wanted_terms(terms)))


def enrolled_credit(df: DataFrame) -> F.Column:
    """Enrolled for semester credit (on canonical rows)."""
    return (F.col("enrolled") == "yes") & (F.col("instructional_area") == "semester credit")


def eligible_rows(clean: DataFrame, degrees: DataFrame, terms: Iterable[str] | None,
                  exclude_plans: bool = True) -> DataFrame:
    """Canonical rows of the model's cohort, all columns kept.

    Enrolled for semester credit, not early college, a declared degree other
    than ``na`` and, optionally, not one of the excluded academic plans. A NULL
    in any tested column removes the row. A degree awarded in the same term
    removes the student-term (anti join on student and term order). With
    ``terms`` None every fall and spring term is kept.
    """
    in_terms = (F.col("term").isin(wanted_terms(terms)) if terms is not None
                else F.pmod(F.col("term_order"), F.lit(100)).isin(2, 3))
    cond = (in_terms & enrolled_credit(clean)
            & (F.col("early_college") == "no") & (F.col("declared_degree") != "na"))
    if exclude_plans:
        cond = cond & ~F.col("academic_plan").isin([p.lower() for p in EXCLUDED_PLANS])
    cohort = clean.filter(F.coalesce(cond, F.lit(False)))
    # Shuffled: Spark would judge the awards by their compressed size and send all of them through the driver.
    awards = degrees.select("student_id", "term_order").hint("merge")
    return cohort.join(awards, KEY, "left_anti")


def eligible_cohort(st: DataFrame, degrees: DataFrame, terms: Iterable[str] | None,
                    exclude_plans: bool = True) -> DataFrame:
    """The student-terms the retention model covers (see ``eligible_rows``)."""
    rows = eligible_rows(clean_student_terms(st), degrees, terms, exclude_plans)
    return rows.select("student_id", F.col("term").alias("start_term"), "term_order",
                       "home_college")


def term_headcounts(st: DataFrame) -> DataFrame:
    """Distinct students enrolled for semester credit per term and home college."""
    st_c = canonical_student_terms(st).filter(enrolled_credit(st))
    return (st_c.groupBy("term", "home_college")
            .agg(F.count_distinct("student_id").cast("bigint").alias("students")))


def approx_term_headcounts(st: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students per term and college (HyperLogLog++).

    With ``rsd`` = 0.01 the estimate is almost always within 5%; groups are the
    same as ``term_headcounts``. Suited to extracts too large for exact
    distinct counting, since each task keeps a fixed-size sketch per group.
    """
    st_c = canonical_student_terms(st).filter(enrolled_credit(st))
    return (st_c.groupBy("term", "home_college")
            .agg(F.approx_count_distinct("student_id", rsd).cast("bigint")
                 .alias("students_approx")))
