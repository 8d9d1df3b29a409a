"""The point-in-time feature table, one row per eligible student-term.

The cohort comes from clean student-term rows; every other source is reduced
to the cohort's grain (or the student's) before it is joined, so each join
meets at most one row per cohort key. These lookups grow with the number of
students, so they are shuffled; Spark would judge some by their compressed size
and send them whole through the driver:

* label and GPA from the per-student timeline (one shuffle by student),
* best test scores as of the term and the waiver flag,
* first registration offset (salted against hot sections),
* ever early college, Pell eligibility for the aid year,
* bridge/gateway membership from one indicator term (spring only).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.text import code, code_literal
from retentio.operators.attributes import ATTRIBUTE_COLUMNS, attribute_exprs
from retentio.operators.aid import pell_eligibility
from retentio.operators.cohort import KEY, clean_student_terms, eligible_rows, filter_terms, rejected_student_terms
from retentio.operators.indicators import gateway_bridge_expr, programme_members
from retentio.operators.placement import SCORE_COLUMNS, best_scores_as_of, first_waiver
from retentio.operators.registration import DEFAULT_SALT_BUCKETS, first_registration
from retentio.operators.timeline import term_timeline
from retentio.session import work_dir
from retentio.sources.schemas import FALL_FEATURE_COLUMNS, FEATURE_COLUMNS, FEATURES
from retentio.sources.warehouse import Sources, load_sources


@dataclass(frozen=True)
class CohortSpec:
    """What differs between the spring and fall feature tables.

    ``terms``: term codes of the table (current first). ``indicator_term``: the
    term whose service indicators mark bridge/gateway students, or None for no
    gateway column. ``gpa``: ``'prior'`` (previous enrolled term) or
    ``'current'`` (same term, recomputed at term end).
    """

    terms: tuple[str, ...]
    indicator_term: str | None
    label_offsets: dict[int, int] = field(default_factory=lambda: {2: 1, 3: 99})
    aid_offsets: dict[str, int] = field(default_factory=lambda: {"SP": 0, "FA": 1})
    exclude_plans: bool = True
    gpa: str = "prior"

    @property
    def columns(self) -> list[str]:
        return FEATURE_COLUMNS if self.indicator_term else FALL_FEATURE_COLUMNS


def prior_terms(current: str, n: int) -> list[str]:
    """The same season in the n years before ``current`` (2024SP -> 2023SP, ...)."""
    c = code_literal(current)
    year, season = int(c[:4]), c[4:]
    return [f"{year - i}{season}" for i in range(1, n + 1)]


def spring_spec(current: str = "2024SP", n_prior: int = 3) -> CohortSpec:
    """Current spring and the springs before it; lagged GPA; gateway flag."""
    return CohortSpec(terms=(code_literal(current), *prior_terms(current, n_prior)),
                      indicator_term=code_literal(current))


def fall_spec(current: str = "2024FA", n_prior: int = 3) -> CohortSpec:
    """Current fall and the falls before it; same-term GPA; no plan filter or gateway."""
    return CohortSpec(terms=(code_literal(current), *prior_terms(current, n_prior)),
                      indicator_term=None, label_offsets={2: 1}, aid_offsets={"FA": 1},
                      exclude_plans=False, gpa="current")


def build_features(sources: Sources, spec: CohortSpec,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The feature table for ``spec`` (37 columns in spring, 36 in fall)."""
    st = sources.student_terms
    rows = eligible_rows(clean_student_terms(st), sources.degrees, spec.terms, spec.exclude_plans)
    attrs = attribute_exprs()
    base = rows.select("student_id", F.col("term").alias("start_term"), "term_order",
                       "home_college", *[attrs[c].alias(c) for c in ATTRIBUTE_COLUMNS])
    # Lookup keys come straight from the term rows (a superset of the cohort's),
    # so the cleaned cohort is computed once and only joined.
    in_terms = st.filter(code("term").isin(list(spec.terms)))
    keys = in_terms.select(*KEY).distinct()
    term_keys = in_terms.select("student_id", code("term").alias("term")).distinct()

    gpa_col = "gpa_at_start" if spec.gpa == "prior" else "gpa_current"
    timeline = term_timeline(st, spec.label_offsets).select(
        *KEY, "retained", F.col(gpa_col).alias("gpa_at_start"), "ever_early_college")
    tests = best_scores_as_of(sources.tests, keys)
    waiver = first_waiver(sources.tests)
    regs = (first_registration(filter_terms(sources.registrations, spec.terms), sources.class_sections, salt_buckets)
            .withColumnRenamed("term", "start_term"))
    pell = (pell_eligibility(term_keys, sources.financial_aid, spec.aid_offsets)
            .select("student_id", F.col("term").alias("start_term"), "pell_eligible"))

    feats = base.join(waiver.hint("merge"), "student_id", "left")
    if spec.indicator_term:
        members = programme_members(sources.service_indicators, spec.indicator_term)
        feats = (feats.join(members.hint("merge"), "student_id", "left")
                 .withColumn("gateway_bridge", gateway_bridge_expr()))
    feats = (feats.join(timeline.hint("merge"), KEY, "left")
             .join(tests.hint("merge"), KEY, "left")
             .join(regs.hint("merge"), ["student_id", "start_term"], "left")
             .join(pell.hint("merge"), ["student_id", "start_term"], "left"))

    zero = F.lit(0)
    out = {
        "retained": F.coalesce("retained", zero),
        "test_waiver": F.coalesce((F.col("term_order") >= F.col("_waiver_from")).cast("int"), zero),
        "ever_early_college": F.coalesce("ever_early_college", zero),
        "pell_eligible": F.coalesce("pell_eligible", zero),
        "count_tests": F.coalesce("count_tests", zero),
        "ptest_exists": F.coalesce("ptest_exists", zero),
    }
    typed = []
    for c in spec.columns:
        expr = out.get(c, F.col(c))
        typed.append(expr.cast("double" if c in SCORE_COLUMNS or c == "gpa_at_start"
                               else "string" if c in ("student_id", "start_term", "home_college")
                               else "int").alias(c))
    return feats.select(*typed)


def spring_features(spark: SparkSession, location: str, current: str = "2024SP") -> DataFrame:
    """Spring feature table for ``current`` and the three springs before it."""
    return build_features(load_sources(spark, location), spring_spec(current))


def write_rejected(sources: Sources, target: str) -> DataFrame:
    """Write the student-term rows that no feature table uses beside it, and read them back."""
    path = f"{target.rstrip('/')}/rejected_student_terms"
    rejected_student_terms(sources.student_terms).write.parquet(path)
    return sources.spark.read.parquet(path)


def feature_table(spark: SparkSession, location: str, current: str = "2024SP",
                  target: str | None = None) -> DataFrame:
    """Write the spring feature table and, beside it, the rows rejected for conflicts; return the table.

    Under the new folder ``target`` these are ``features``, in a folder for each
    start_term, and ``rejected_student_terms``. A student-term is in one of them
    at most.
    """
    target = (target or work_dir(spark, "feature-table")).rstrip("/")
    sources = load_sources(spark, location)
    write_rejected(sources, target)
    build_features(sources, spring_spec(current)).write.partitionBy("start_term").parquet(f"{target}/features")
    return spark.read.schema(FEATURES).parquet(f"{target}/features").select(FEATURE_COLUMNS)


def fall_features(spark: SparkSession, location: str, current: str = "2024FA") -> DataFrame:
    """Fall feature table for ``current`` and the three falls before it."""
    return build_features(load_sources(spark, location), fall_spec(current))


# Independent check of the default spring table, written for DuckDB over views
# named after the source relations: tests fan out and are grouped back, the
# label is an offset self-join and the GPA a lag, as a warehouse query would.
BUILD_FEATURES_SQL = r"""
WITH st AS (
  SELECT student_id, upper(regexp_replace(term, '\s', '', 'g')) AS term, term_order,
         lower(rtrim(enrolled)) AS enrolled, lower(rtrim(instructional_area)) AS instructional_area,
         lower(rtrim(early_college)) AS early_college,
         CASE WHEN isnan(gpa_cumulative) THEN NULL ELSE gpa_cumulative END AS gpa_cumulative,
         lower(rtrim(retention_status)) AS retention_status,
         upper(regexp_replace(starting_cohort_term, '\s', '', 'g')) AS starting_cohort_term,
         upper(rtrim(home_college)) AS home_college, lower(rtrim(gender)) AS gender, age_at_census,
         lower(rtrim(ethnicity)) AS ethnicity, lower(rtrim(star_eligibility)) AS star_eligibility,
         lower(rtrim(declared_degree)) AS declared_degree, lower(rtrim(full_or_part_time)) AS full_or_part_time,
         lower(rtrim(athletic_indicator)) AS athletic_indicator, lower(rtrim(academic_plan)) AS academic_plan
  FROM student_terms),
versions AS (SELECT DISTINCT * FROM st),
single AS (SELECT student_id, term_order FROM versions GROUP BY 1, 2 HAVING count(*) = 1),
clean AS (SELECT v.* FROM versions v JOIN single USING (student_id, term_order)),
cohort AS (
  SELECT c.* FROM clean c
  WHERE c.term IN ('2024SP', '2023SP', '2022SP', '2021SP')
    AND enrolled = 'yes' AND instructional_area = 'semester credit' AND early_college = 'no'
    AND declared_degree <> 'na'
    AND academic_plan NOT IN ('communications technology-aas', 'electric construction tech-aas')
    AND NOT EXISTS (SELECT 1 FROM degrees d WHERE d.student_id = c.student_id AND d.term_order = c.term_order)),
enr AS (SELECT DISTINCT student_id, term_order FROM st
        WHERE enrolled = 'yes' AND instructional_area = 'semester credit'),
gpa_t AS (SELECT student_id, term_order, max(gpa_cumulative) AS g FROM st
          WHERE enrolled = 'yes' AND instructional_area = 'semester credit' GROUP BY 1, 2),
prior AS (SELECT student_id, term_order,
                 lag(g) OVER (PARTITION BY student_id ORDER BY term_order) AS gpa_at_start FROM gpa_t),
regs AS (
  SELECT r.colleague_id AS student_id, upper(regexp_replace(r.term, '\s', '', 'g')) AS term,
         min(date_diff('day', s.start_date, CAST(r.status_date AS DATE))) AS first_reg
  FROM registrations r LEFT JOIN class_sections s ON r.class_section = s.class_section
  WHERE lower(rtrim(r.status)) = 'e' AND lower(rtrim(r.academic_level)) = 'cred'
  GROUP BY 1, 2),
tq AS (SELECT DISTINCT student_id, lower(rtrim(test)) AS test, lower(rtrim(test_category)) AS cat,
              high_score, term_taken_order FROM tests),
q AS (SELECT * FROM tq WHERE test IN ('cccrtw - writing', 'act - composite', 'aleks ppl - math')
                          OR (cat = 'sat' AND high_score >= 100)),
undated AS (SELECT student_id, count(*) AS n FROM q WHERE term_taken_order IS NULL GROUP BY 1),
as_of AS (
  SELECT c.student_id, c.term_order,
         max(CASE WHEN q.test = 'aleks ppl - math' THEN q.high_score END) AS aleks,
         max(CASE WHEN q.test = 'sat - new - evidence based read & writing' THEN q.high_score END) AS sat_english,
         max(CASE WHEN q.test = 'sat - new - math section score sat' THEN q.high_score END) AS sat_math,
         max(CASE WHEN q.test = 'act - composite' THEN q.high_score END) AS act_composite,
         max(CASE WHEN q.test = 'cccrtw - writing' THEN q.high_score END) AS cccrtw,
         count(*) AS n
  FROM cohort c JOIN q ON q.student_id = c.student_id AND q.term_taken_order <= c.term_order
  GROUP BY 1, 2),
waiver AS (SELECT student_id, min(term_taken_order) AS w FROM tests
           WHERE lower(rtrim(test_category)) = 'placement test waiver' GROUP BY 1),
ec AS (SELECT student_id, max(CASE WHEN enrolled = 'yes' AND early_college = 'yes' THEN 1 ELSE 0 END) AS ec
       FROM st GROUP BY 1),
pell AS (SELECT DISTINCT student_id, aid_year FROM financial_aid
         WHERE lower(rtrim(federal_id)) = 'pell' AND lower(rtrim(pell_candidacy)) = 'yes'),
ind AS (SELECT student_id,
               max(CASE WHEN lower(rtrim(reason)) = 'bridg' THEN 1 ELSE 0 END) AS bridge,
               max(CASE WHEN lower(rtrim(reason)) IN ('gw1', 'gwy') THEN 1 ELSE 0 END) AS gateway
        FROM service_indicators WHERE upper(regexp_replace(term, '\s', '', 'g')) = '2024SP' GROUP BY 1),
flat AS (
  SELECT c.*,
         CASE WHEN c.retention_status IN ('new', 'transfer in') OR c.starting_cohort_term = c.term
              THEN 1 ELSE 0 END AS new_student
  FROM cohort c)
SELECT c.student_id, c.term AS start_term, p.gpa_at_start,
       CASE WHEN nx.student_id IS NULL THEN 0 ELSE 1 END AS retained,
       c.new_student,
       CASE WHEN a.n > 0 THEN 1 ELSE 0 END AS ptest_exists,
       a.aleks, a.sat_english, a.sat_math, a.act_composite, a.cccrtw,
       CASE WHEN a.n > 0 THEN a.n + coalesce(u.n, 0) ELSE 0 END AS count_tests,
       CASE WHEN w.w IS NOT NULL AND c.term_order >= w.w THEN 1 ELSE 0 END AS test_waiver,
       c.home_college,
       CASE WHEN c.home_college = 'DA' THEN 1 ELSE 0 END AS hc_da,
       CASE WHEN c.home_college = 'KK' THEN 1 ELSE 0 END AS hc_kk,
       CASE WHEN c.home_college = 'MX' THEN 1 ELSE 0 END AS hc_mx,
       CASE WHEN c.home_college = 'OH' THEN 1 ELSE 0 END AS hc_oh,
       CASE WHEN c.home_college = 'TR' THEN 1 ELSE 0 END AS hc_tr,
       CASE WHEN c.home_college = 'WR' THEN 1 ELSE 0 END AS hc_wr,
       CASE WHEN c.home_college NOT IN ('DA', 'HW', 'KK', 'MX', 'OH', 'TR', 'WR') THEN 1 ELSE 0 END AS hc_other,
       r.first_reg,
       CASE WHEN c.gender = 'male' THEN 1 ELSE 0 END AS gender_male,
       CASE WHEN c.gender = '(blank)' THEN 1 ELSE 0 END AS gender_unknown,
       coalesce(c.age_at_census, 0) AS age,
       CASE WHEN c.ethnicity = 'black' THEN 1 ELSE 0 END AS eth_black,
       CASE WHEN c.ethnicity = 'asian' THEN 1 ELSE 0 END AS eth_asian,
       CASE WHEN c.ethnicity = 'white' THEN 1 ELSE 0 END AS eth_white,
       CASE WHEN c.ethnicity NOT IN ('black', 'hispanic', 'white', 'asian') THEN 1 ELSE 0 END AS eth_other,
       CASE WHEN c.star_eligibility = 'str' THEN 1 ELSE 0 END AS star_status,
       CASE WHEN c.declared_degree IN ('ac', 'bc') THEN 1 ELSE 0 END AS deg_cert,
       CASE WHEN c.declared_degree IN ('aas', 'ags') THEN 1 ELSE 0 END AS deg_terminal,
       CASE WHEN c.full_or_part_time = 'full-time' THEN 1 ELSE 0 END AS ft,
       coalesce(e.ec, 0) AS ever_early_college,
       CASE WHEN c.athletic_indicator = 'no' THEN 0 ELSE 1 END AS athletic,
       CASE WHEN pl.student_id IS NULL THEN 0 ELSE 1 END AS pell_eligible,
       CASE WHEN (coalesce(i.bridge, 0) = 1 OR (coalesce(i.gateway, 0) = 1 AND c.new_student = 1))
                 AND c.home_college = 'TR' THEN 1 ELSE 0 END AS gateway_bridge
FROM flat c
LEFT JOIN prior p USING (student_id, term_order)
LEFT JOIN enr nx ON nx.student_id = c.student_id
     AND nx.term_order = c.term_order + CASE WHEN c.term_order % 100 = 2 THEN 1 ELSE 99 END
LEFT JOIN as_of a USING (student_id, term_order)
LEFT JOIN undated u USING (student_id)
LEFT JOIN waiver w USING (student_id)
LEFT JOIN regs r ON r.student_id = c.student_id AND r.term = c.term
LEFT JOIN ec e USING (student_id)
LEFT JOIN pell pl ON pl.student_id = c.student_id
     AND pl.aid_year = CAST(left(c.term, 4) AS INTEGER) + CASE WHEN c.term LIKE '%FA' THEN 1 ELSE 0 END
LEFT JOIN ind i USING (student_id)
"""

# The fall table by the same statement: other terms, every academic plan, the term's own GPA.
BUILD_FEATURES_FALL_SQL = f"""
SELECT * EXCLUDE (gateway_bridge) FROM ({
    BUILD_FEATURES_SQL
    .replace("'2024SP', '2023SP', '2022SP', '2021SP'", "'2024FA', '2023FA', '2022FA', '2021FA'")
    .replace("AND academic_plan NOT IN ('communications technology-aas', 'electric construction tech-aas')", "")
    .replace("lag(g) OVER (PARTITION BY student_id ORDER BY term_order)", "g")})
"""
